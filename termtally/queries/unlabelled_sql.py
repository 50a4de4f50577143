"""DuckDB reference SQL for the exact queries in :mod:`termtally.queries.unlabelled`, with iterations unrolled."""

from termtally.queries import sql_parts as sql


def _self_training_iteration(i: int) -> str:
    return f"""
        corpus_{i + 1} AS MATERIALIZED (
            FROM corpus_0 UNION ALL
            SELECT predicted, tokens
            FROM feed JOIN {sql.top_two_classes(sql.scores(f"corpus_{i}", "feed"))} USING (doc_id)
            WHERE margin >= 10 OR runner_up IS NULL
        )
    """


SELF_TRAINING = f"""
    WITH feed AS MATERIALIZED {sql.FEED}, corpus_0 AS MATERIALIZED (SELECT label, tokens FROM {sql.TRAIN}),
    {", ".join(map(_self_training_iteration, range(3)))}
    SELECT * FROM {sql.held_out_predictions(sql.scores("corpus_3", sql.TEST))}
"""


def _em_iteration(i: int) -> str:
    return f"""
        members_{i} AS MATERIALIZED (FROM certain UNION ALL SELECT true, doc_id, candidate, posterior FROM shared_{i}),
        counts_{i} AS MATERIALIZED (
            SELECT label, term, fsum(weight * tf) AS n FROM members_{i} JOIN bags USING (in_feed, doc_id) GROUP BY ALL
        ),
        classes_{i} AS (
            SELECT label, fsum(weight) / (SELECT fsum(weight) FROM members_{i}) AS share,
                   (SELECT coalesce(fsum(n), 0) FROM counts_{i} c WHERE c.label = members_{i}.label)
                   + 0.1::DOUBLE * (SELECT count(DISTINCT term) FROM bags) AS denominator
            FROM members_{i} GROUP BY label
        ),
        scores_{i} AS (
            SELECT 0 AS m, doc_id, label AS candidate,
                   ln(share) + coalesce(fsum(tf * ln((coalesce(n, 0) + 0.1) / denominator)), 0) AS log_score
            FROM (SELECT true AS in_feed, doc_id, classes_{i}.* FROM {sql.FEED}, classes_{i})
            LEFT JOIN bags USING (in_feed, doc_id) LEFT JOIN counts_{i} USING (label, term)
            GROUP BY doc_id, label, share
        ),
        shared_{i + 1} AS MATERIALIZED {sql.with_posterior(f"scores_{i}")}
    """


SEMI_SUPERVISED_EM = f"""
    WITH bags AS MATERIALIZED (
        SELECT *, count(*) AS tf FROM (
            SELECT false AS in_feed, doc_id, unnest(tokens) AS term FROM {sql.TRAIN}
            UNION ALL SELECT true, doc_id, unnest(tokens) FROM {sql.FEED}
        ) GROUP BY ALL
    ),
    certain AS (SELECT false AS in_feed, doc_id, label, 1::DOUBLE AS weight FROM {sql.TRAIN}),
    shared_0 AS (SELECT doc_id, label AS candidate, weight AS posterior FROM certain WHERE false),
    {", ".join(map(_em_iteration, range(4)))}
    SELECT doc_id, predicted, log_score FROM {sql.top_predictions("shared_4")}
"""


def _prior_update_step(i: int) -> str:
    rescored = f"""(
        SELECT doc_id, candidate, fit + if(share > 0, ln(share), '-Infinity'::DOUBLE) AS log_score
        FROM fits JOIN shares_{i} USING (candidate)
    )"""
    return f"""
        shares_{i + 1} AS MATERIALIZED (
            SELECT candidate, avg(posterior) AS share FROM {sql.with_posterior(rescored)} GROUP BY ALL
        )
    """


ESTIMATE_FEED_PRIORS = f"""
    WITH fits AS MATERIALIZED (
        SELECT doc_id, candidate, log_prior, log_score - log_prior AS fit FROM {sql.scores(sql.TRAIN, sql.FEED)}
    ),
    shares_0 AS MATERIALIZED (SELECT DISTINCT candidate, exp(log_prior) AS share FROM fits),
    {", ".join(map(_prior_update_step, range(10)))}
    SELECT candidate AS label, shares_0.share AS train_prior,
           if(shares_10.share < 1e-12, 0, shares_10.share) AS feed_prior
    FROM shares_0 JOIN shares_10 USING (candidate)
"""
