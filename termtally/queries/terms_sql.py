"""DuckDB reference SQL for the exact queries in :mod:`termtally.queries.terms`."""

from termtally.queries import sql_parts as sql

_COUNTS = sql.term_counts(sql.TRAIN)

_JENSEN_SHANNON = "fsum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2"


def _term_shares(counts: str) -> str:
    return f"(SELECT label, term, n / sum(n) OVER (PARTITION BY label) AS share FROM {counts})"


TELLING_TERMS = f"""
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY (n + 1) / (n_other + 1) DESC, term)::INT AS rank,
           term, n, n_other, ln((n + 1) / (inside + all_terms)) - ln((n_other + 1) / (outside + all_terms)) AS log_ratio
    FROM (
        SELECT *, (sum(n) OVER (PARTITION BY term) - n)::BIGINT AS n_other, sum(n) OVER (PARTITION BY label) AS inside,
               sum(n) OVER () - inside AS outside, count(DISTINCT term) OVER () AS all_terms
        FROM {_COUNTS}
    ) QUALIFY rank <= 20
"""

SELECT_TERMS_CHI_SQUARE = f"""
    WITH holding AS (SELECT label, term, count(*)::HUGEINT AS a FROM {sql.term_frequencies(sql.TRAIN)} GROUP BY ALL),
    cells AS (
        SELECT label, term, a, sum(a) OVER (PARTITION BY term) - a AS b, n_docs - a AS c,
               (SELECT count(*) FROM {sql.TRAIN}) - a - b - c AS d
        FROM holding JOIN {sql.doc_counts(sql.TRAIN)} USING (label)
    ),
    tested AS (
        SELECT *, (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi2
        FROM cells WHERE a * d > b * c
    )
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(chi2, 6) DESC, term)::INT AS rank, term,
           a::BIGINT AS docs_in_class, b::BIGINT AS docs_elsewhere, chi2
    FROM tested QUALIFY rank <= 100
"""

CLASS_SIMILARITY = f"""
    WITH shares AS MATERIALIZED {_term_shares(_COUNTS)},
    labels AS (SELECT DISTINCT label AS other FROM shares),
    sides AS (
        SELECT label_a, label_b, coalesce(a.share, 0) AS p, coalesce(b.share, 0) AS q
        FROM (SELECT label AS label_a, other AS label_b, term, share FROM shares JOIN labels ON label < other) a
        FULL JOIN (SELECT other AS label_a, label AS label_b, term, share FROM shares JOIN labels ON other < label) b
        USING (label_a, label_b, term)
    )
    SELECT label_a, label_b, count(*) FILTER (p > 0 AND q > 0) AS shared_terms, {_JENSEN_SHANNON} AS divergence
    FROM sides GROUP BY label_a, label_b
"""

MODEL_DRIFT = f"""
    SELECT label, count(*) FILTER (p > 0 AND q > 0) AS kept_terms, count(*) FILTER (p = 0) AS new_terms,
           count(*) FILTER (q = 0) AS gone_terms, if(sum(p) > 0 AND sum(q) > 0, {_JENSEN_SHANNON}, NULL) AS divergence
    FROM (
        SELECT label, coalesce(a.share, 0) AS p, coalesce(b.share, 0) AS q
        FROM {_term_shares(sql.STORED_TERM_COUNTS)} a FULL JOIN {_term_shares(_COUNTS)} b USING (label, term)
    ) GROUP BY label
"""

UNKNOWN_TERM_RATES = f"""
    WITH occurrences AS (
        SELECT *, term NOT IN (SELECT term FROM {_COUNTS}) AS unseen
        FROM (SELECT doc_id, unnest(tokens) AS term FROM {sql.FEED})
    )
    SELECT received_on, count(DISTINCT doc_id) AS n_docs, count(term) AS n_tokens,
           count(*) FILTER (unseen) AS unknown_tokens,
           count(DISTINCT term) FILTER (unseen) AS unknown_terms,
           {sql.ratio("unknown_tokens", "n_tokens")} AS unknown_rate
    FROM {sql.FEED} LEFT JOIN occurrences USING (doc_id) GROUP BY received_on
"""
