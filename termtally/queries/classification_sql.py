"""DuckDB reference queries for :mod:`termtally.queries.classification`."""

from termtally.queries import sql_parts as sql

_SCORES = sql.scores(sql.TRAIN, sql.TEST)

IDENTIFY_LANGUAGE = f"""
    WITH prose AS (SELECT doc_id, lang AS label, {sql.tokens()} AS tokens FROM documents),
    known AS (SELECT * FROM prose WHERE doc_id % 5 != 0 AND label IS NOT NULL),
    held_out AS (SELECT * FROM prose WHERE doc_id % 5 = 0)
    SELECT doc_id, label, predicted, log_score
    FROM prose JOIN {sql.top_predictions(sql.scores("known", "held_out"))} USING (doc_id)
"""

SCORE_DOCUMENTS = f"SELECT doc_id, label, candidate, log_prior, log_score FROM test_docs JOIN {_SCORES} USING (doc_id)"

CANDIDATE_CLASSES = f"SELECT * EXCLUDE (log_score) FROM ({SCORE_DOCUMENTS})"

LOOKUP_LIKELIHOODS = f"""
    WITH counts AS (SELECT label AS candidate, term, n FROM {sql.term_counts(sql.TRAIN)})
    SELECT doc_id, candidate, term, tf, n IS NOT NULL AS seen, (coalesce(n, 0) + 1) / denominator AS p
    FROM (
        SELECT * FROM {sql.term_frequencies(sql.TEST)},
               (SELECT candidate, sum(n + 1) AS denominator FROM counts GROUP BY ALL)
    ) LEFT JOIN counts USING (candidate, term)
"""

PREDICT = f"SELECT * FROM {sql.PREDICTIONS}"

CLASSIFY_TABLE = PREDICT

WRITE_TABLE = PREDICT

TOP_CLASSES = f"""
    SELECT doc_id, rank, candidate, log_score, if(posterior < 1e-300, 0, posterior) AS posterior
    FROM {sql.ranked(sql.with_posterior(_SCORES))} WHERE rank <= 3
"""

EXPLAIN_PREDICTIONS = f"""
    WITH likelihoods AS MATERIALIZED ({LOOKUP_LIKELIHOODS}),
    weighted AS (
        SELECT pair.doc_id, predicted, runner_up, a.term, a.tf, a.tf * ln(a.p) - b.tf * ln(b.p) AS weight
        FROM {sql.top_two_classes(_SCORES)} pair
        JOIN likelihoods a ON a.doc_id = pair.doc_id AND a.candidate = predicted
        JOIN likelihoods b ON b.doc_id = pair.doc_id AND b.candidate = runner_up AND b.term = a.term
    )
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term)::INT AS rank,
           * EXCLUDE (doc_id)
    FROM weighted QUALIFY rank <= 5
"""

REVIEW_QUEUE = f"""
    WITH waiting AS (SELECT * FROM {sql.FEED} ANTI JOIN {sql.REVIEWED} USING (doc_id) WHERE len(tokens) > 0)
    SELECT predicted, row_number() OVER (PARTITION BY predicted ORDER BY round(margin, 6), doc_id)::INT AS rank,
           doc_id, runner_up, margin
    FROM {sql.top_two_classes(sql.scores(sql.TRAIN, "waiting"))} WHERE runner_up IS NOT NULL QUALIFY rank <= 20
"""
