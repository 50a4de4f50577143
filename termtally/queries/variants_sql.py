"""DuckDB SQL equivalents of the exactly reproducible queries in :mod:`termtally.queries.variants`."""

from termtally.queries import sql_parts as sql

_CLASS_STATS_CTES = f"""
    counts AS MATERIALIZED {sql.term_counts(sql.TRAIN)},
    vocabulary AS (SELECT term, sum(n) AS total FROM counts GROUP BY term),
    trained AS (
        SELECT * FROM (SELECT *, ln(n_docs / sum(n_docs) OVER ()) AS log_prior FROM {sql.doc_counts(sql.TRAIN)})
        JOIN (SELECT label, sum(n) AS n_tokens, count(*) AS vocab_size FROM counts GROUP BY label) USING (label)
    )
"""


def _predictions_from_parts(base_score: str) -> str:
    """Build SQL for predictions scored as ``base_score`` plus the sum of ``part`` in a relation named ``parts``."""
    return sql.held_out_predictions(f"""(
        SELECT 0 AS m, doc_id, label AS candidate, {base_score} + coalesce(total, 0) AS log_score
        FROM (SELECT doc_id, trained.* FROM test_docs, trained)
        LEFT JOIN (SELECT doc_id, label, fsum(part) AS total FROM parts GROUP BY ALL) USING (doc_id, label)
    )""")


TEXTBOOK_CLASSIFY = f"""
    WITH {_CLASS_STATS_CTES},
    kept AS (
        SELECT doc_id, list(term) AS tokens
        FROM (SELECT doc_id, unnest(tokens) AS term FROM {sql.TEST}) SEMI JOIN vocabulary USING (term) GROUP BY doc_id
    ),
    known_only AS (SELECT doc_id, tokens FROM test_docs LEFT JOIN kept USING (doc_id))
    SELECT * FROM {sql.held_out_predictions(sql.scores(sql.TRAIN, "known_only", "(n + 1) / (n_tokens + all_terms)"))}
"""

COMPLEMENT_CLASSIFY = f"""
    WITH {_CLASS_STATS_CTES},
    parts AS (
        SELECT doc_id, label,
               -ln((total - coalesce(n, 0) + 1) / ((SELECT sum(total + 1) FROM vocabulary) - n_tokens)) AS part
        FROM (SELECT * FROM (SELECT doc_id, unnest(tokens) AS term FROM {sql.TEST}), trained)
        JOIN vocabulary USING (term) LEFT JOIN counts USING (label, term)
    )
    SELECT doc_id, label, predicted, log_score AS score FROM {_predictions_from_parts("0")}
"""

BERNOULLI_CLASSIFY = f"""
    WITH {_CLASS_STATS_CTES},
    holding AS (SELECT label, term, count(*) AS d FROM {sql.term_frequencies(sql.TRAIN)} GROUP BY ALL),
    chances AS MATERIALIZED (
        SELECT label, term, (coalesce(d, 0) + 0.1::DOUBLE) / (n_docs + 0.2::DOUBLE) AS p
        FROM (SELECT * FROM trained, vocabulary) LEFT JOIN holding USING (label, term)
    ),
    parts AS (
        SELECT doc_id, lacking.*
        FROM test_docs, (SELECT label, fsum(ln(1 - p)) AS part FROM chances GROUP BY label) lacking
        UNION ALL SELECT doc_id, chances.label, ln(p) - ln(1 - p)
                  FROM {sql.term_frequencies(sql.TEST)} JOIN chances USING (term)
    )
    SELECT * FROM {_predictions_from_parts("log_prior")}
"""

TFIDF_CLASSIFY = f"""
    WITH {_CLASS_STATS_CTES},
    rarity AS (
        SELECT term, 1 + ln((1 + (SELECT count(*) FROM {sql.TRAIN})) / (1 + count(*))) AS idf
        FROM {sql.term_frequencies(sql.TRAIN)} GROUP BY term
    ),
    weights AS MATERIALIZED (
        SELECT label, term, fsum((1 + ln(tf)) * idf) AS w
        FROM {sql.term_frequencies(sql.TRAIN)} JOIN rarity USING (term) GROUP BY ALL
    ),
    parts AS (
        SELECT doc_id, label, (1 + ln(tf)) * idf * ln((coalesce(w, 0) + 1) / denominator) AS part
        FROM (
            SELECT * FROM (SELECT doc_id, term, tf FROM {sql.term_frequencies(sql.TEST)}),
                          (SELECT label, fsum(w + 1) AS denominator FROM weights GROUP BY label)
        ) JOIN rarity USING (term) LEFT JOIN weights USING (label, term)
    )
    SELECT * FROM {_predictions_from_parts("log_prior")}
"""


def _bigrams(docs: str) -> str:
    bigrams_expr = "[tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]"
    return f"(SELECT doc_id, unnest({bigrams_expr}) AS pair FROM {docs})"


def _with_bigrams(docs: str) -> str:
    return f"""(
        SELECT doc_id, label, list_concat(tokens, found) AS tokens FROM {docs}
        LEFT JOIN (
            SELECT doc_id, list(pair) AS found FROM {_bigrams(docs)} SEMI JOIN phrases USING (pair) GROUP BY doc_id
        ) USING (doc_id)
    )"""


BIGRAM_CLASSIFY = f"""
    WITH phrases AS MATERIALIZED (SELECT pair FROM {_bigrams(sql.TRAIN)} GROUP BY pair HAVING count(*) >= 5)
    SELECT * FROM {sql.held_out_predictions(sql.scores(_with_bigrams(sql.TRAIN), _with_bigrams(sql.TEST)))}
"""
