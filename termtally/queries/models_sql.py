"""DuckDB reference queries for :mod:`termtally.queries.models`."""

from termtally.queries import sql_parts as sql

_DOCUMENTS = sql.doc_counts(sql.TRAIN)
_TERMS = sql.term_counts(sql.TRAIN)

CLASS_DOC_COUNTS = f"SELECT * FROM {_DOCUMENTS}"

CLASS_TERM_COUNTS = f"SELECT * FROM {_TERMS}"

CLASS_PRIORS = (
    f"SELECT label, n_docs, n_docs / sum(n_docs) OVER () AS prior FROM {_DOCUMENTS}"
)

CLASS_TOTALS = f"""
    SELECT label, sum(n)::BIGINT AS n_tokens, count(*) AS vocab_size, sum(n + 1)::BIGINT AS denominator,
           1 / sum(n + 1) AS p_unseen
    FROM {_TERMS} GROUP BY label
"""

TERM_LIKELIHOODS = f"SELECT label, term, n, (n + 1) / sum(n + 1) OVER (PARTITION BY label) AS p FROM {_TERMS}"

UNSEEN_LIKELIHOODS = f"SELECT label, p_unseen FROM ({CLASS_TOTALS})"

TRAIN_TABLE_MODEL = f"SELECT * FROM {sql.model_rows(_DOCUMENTS, _TERMS)}"

EXPORT_SORTED_MODEL = rf"""
    SELECT if(term IS NULL, 'doc_counts', 'term_counts') AS layout,
           row_number() OVER (PARTITION BY kind ORDER BY concat_ws(chr(9), label, term)) AS line_no,
           concat_ws(chr(9), label, term, n) AS line
    FROM ({TRAIN_TABLE_MODEL}) WHERE regexp_full_match(label, '[^\t\r\n]+')
"""

AUDIT_STORED_MODEL = f"""
    WITH d AS {sql.DOC_COUNT_LINES}, t AS {sql.TERM_COUNT_LINES}
    SELECT label, issue, n::BIGINT AS n FROM (
        SELECT label, 'bad_doc_line' AS issue, count(*) AS n FROM d WHERE NOT valid GROUP BY label
        UNION ALL SELECT label, 'bad_term_line', count(*) FROM t WHERE NOT valid GROUP BY label
        UNION ALL SELECT label, 'repeated_doc_key', count(*) - 1 FROM d WHERE valid GROUP BY label
        UNION ALL SELECT label, 'repeated_term_key', count(*) - count(DISTINCT term) FROM t WHERE valid GROUP BY label
        UNION ALL SELECT label, 'multiword_term', count(DISTINCT term) FROM t
                  WHERE valid AND len({sql.tokens("term")}) > 1 GROUP BY label
        UNION ALL (SELECT label, 'no_terms', 1 FROM d WHERE valid EXCEPT SELECT label, 'no_terms', 1 FROM t WHERE valid)
        UNION ALL (SELECT label, 'no_documents', 1 FROM t WHERE valid
                   EXCEPT SELECT label, 'no_documents', 1 FROM d WHERE valid)
    ) WHERE n > 0
"""
