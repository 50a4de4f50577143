"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The fragments implement each definition directly, without the optimizations that make the Spark jobs scale, so the two
implementations can be cross-checked. Each fragment is a parenthesized relation or an expression.
"""

WHITESPACE = r" \t\n\x0B\f\r"
NAN = "'NaN'::DOUBLE"


def tokens(text: str = "text") -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE}]+')"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), {NAN})"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


TRAIN = f"(SELECT *, {tokens()} AS tokens FROM train_docs WHERE label IS NOT NULL)"
TEST = f"(SELECT *, {tokens()} AS tokens FROM test_docs)"
LABELLED_TEST = f"(SELECT * FROM {TEST} WHERE label IS NOT NULL)"
FEED = f"""(
    SELECT *, {tokens()} AS tokens, {utc("received_at")}::DATE AS received_on
    FROM (SELECT DISTINCT * FROM incoming_docs)
)"""
REVIEWED = """(
    SELECT doc_id, label FROM label_reviews WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

PATH_LABELS = (
    "string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS doc_name"
)
IS_HIDDEN = "regexp_matches(path, '(^|/)[._]')"


def files(root: str) -> str:
    """Select non-hidden files under ``root`` with their ``text`` and ``lines``.

    Files must be uncompressed, valid UTF-8 because the SQL cannot decompress them or repair invalid bytes.
    """
    return rf"""(
        WITH visible AS MATERIALIZED (
            SELECT * FROM corpus_files WHERE starts_with(path, '{root}/') AND NOT {IS_HIDDEN}
        ),
        texts AS (SELECT path, {PATH_LABELS}, regexp_replace(decode(content), '^\x{{FEFF}}', '') AS text FROM visible)
        SELECT *, CASE WHEN text = '' THEN []
                       ELSE string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS lines
        FROM texts
    )"""


TRAIN_FILES = f"(SELECT *, [{trimmed('l')} FOR l IN lines IF {trimmed('l')} != ''] AS tokens FROM {files('train')})"
TEST_FILES = f"(SELECT *, path AS doc_id, {tokens()} AS tokens FROM {files('test')} WHERE len(lines) > 0)"


def _fields(table: str) -> str:
    return f"(SELECT *, string_split(line, chr(9)) AS f FROM {table})"


_LAST_FIELD_COUNT = (
    "CASE WHEN regexp_full_match(f[-1], '[0-9]{1,18}') THEN f[-1]::BIGINT ELSE 0 END"
)

DOC_COUNT_LINES = f"""(
    SELECT f[1] AS label, {_LAST_FIELD_COUNT} AS n, len(f) = 2 AND label != '' AND n > 0 AS valid
    FROM {_fields("doc_count_lines")}
)"""
TERM_COUNT_LINES = f"""(
    SELECT f[1] AS label, {trimmed("coalesce(array_to_string(f[2:-2], chr(9)), '')")} AS term, {_LAST_FIELD_COUNT} AS n,
           len(f) >= 3 AND label != '' AND term != '' AND n > 0 AS valid
    FROM {_fields("term_count_lines")}
)"""
STORED_DOC_COUNTS = f"(SELECT label, sum(n)::BIGINT AS n_docs FROM {DOC_COUNT_LINES} WHERE valid GROUP BY ALL)"
STORED_TERM_COUNTS = f"(SELECT label, term, sum(n)::BIGINT AS n FROM {TERM_COUNT_LINES} WHERE valid GROUP BY ALL)"
STORED_DOCUMENTS = f"""(
    SELECT line, f[1] AS label, f[2] AS doc_name, {tokens("array_to_string(f[3:], ' ')")} AS tokens
    FROM {_fields("prepared_lines")} WHERE f[1] != '' AND f[2] != ''
)"""
STORED_PREDICTIONS = rf"""(
    SELECT run_name, f[1] AS label, f[2] AS doc_name, f[3] AS predicted,
           CASE WHEN regexp_full_match({trimmed("f[4]")}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
                THEN {trimmed("f[4]")}::DOUBLE END AS log_score
    FROM {_fields("prediction_lines")} WHERE f[1] != '' AND f[2] != '' AND f[3] != ''
)"""


def doc_counts(docs: str, by: str = "") -> str:
    return f"(SELECT {by} label, count(*) AS n_docs FROM {docs} GROUP BY ALL)"


def term_counts(docs: str, by: str = "") -> str:
    return f"(SELECT *, count(*) AS n FROM (SELECT {by} label, unnest(tokens) AS term FROM {docs}) GROUP BY ALL)"


def term_frequencies(docs: str) -> str:
    return f"(SELECT *, count(*) AS tf FROM (SELECT doc_id, label, unnest(tokens) AS term FROM {docs}) GROUP BY ALL)"


def model_rows(doc_counts_sql: str, term_counts_sql: str) -> str:
    return f"""(
        SELECT 'documents' AS kind, label, NULL::VARCHAR AS term, n_docs AS n FROM {doc_counts_sql}
        UNION ALL SELECT 'term', label, term, n FROM {term_counts_sql}
    )"""


def training_sets_as_of(cutoffs: str) -> str:
    """Build a snapshot of the labelled documents for each date ``m`` in ``cutoffs``, applying only earlier changes."""
    return f"""(
        WITH newest AS (
            SELECT * FROM {cutoffs} JOIN train_changes ON {utc("changed_at")}::DATE < m
            QUALIFY row_number() OVER (PARTITION BY m, doc_id ORDER BY changed_at DESC, change_id DESC) = 1
        )
        SELECT m, label, tokens FROM (SELECT * FROM {cutoffs}, {TRAIN}) ANTI JOIN newest USING (m, doc_id)
        UNION ALL SELECT m, label, {tokens()} FROM newest WHERE NOT deleted AND label IS NOT NULL
    )"""


EDITED_TRAIN = f"""(SELECT label, tokens FROM {training_sets_as_of("(SELECT 'infinity'::DATE AS m)")})"""

ADD_ONE = "(n + 1) / (n_tokens + vocab_size)"


def scores_from_counts(
    doc_counts_sql: str, term_counts_sql: str, docs: str, likelihood: str = ADD_ONE
) -> str:
    """Score documents by looking up every token in every class of model ``m``.

    Output columns: ``m, doc_id, candidate, log_prior, log_score``.
    """
    return f"""(
        WITH model_terms AS MATERIALIZED {term_counts_sql},
        to_score AS MATERIALIZED {docs},
        shares AS (SELECT m, label, ln(n_docs / sum(n_docs) OVER (PARTITION BY m)) AS log_prior FROM {doc_counts_sql}),
        sizes AS (SELECT m, label, sum(n) AS n_tokens, count(*) AS vocab_size FROM model_terms GROUP BY ALL),
        vocabularies AS (SELECT m, count(DISTINCT term) AS all_terms FROM model_terms GROUP BY ALL),
        classes AS (SELECT * FROM shares JOIN sizes USING (m, label) JOIN vocabularies USING (m)),
        looked_up AS (
            SELECT m, doc_id, label, coalesce(n, 0) AS n, n_tokens, vocab_size, all_terms
            FROM (SELECT m, doc_id, unnest(tokens) AS term FROM to_score)
            JOIN classes USING (m) LEFT JOIN model_terms USING (m, label, term)
        ),
        sums AS (SELECT m, doc_id, label, fsum(ln({likelihood})) AS total FROM looked_up GROUP BY ALL)
        SELECT m, doc_id, label AS candidate, log_prior, log_prior + coalesce(total, 0) AS log_score
        FROM (SELECT m, doc_id FROM to_score) JOIN classes USING (m) LEFT JOIN sums USING (m, doc_id, label)
    )"""


def only_model(rows: str) -> str:
    return f"(SELECT 0 AS m, * FROM {rows})"


def scores_by_model(train_docs: str, docs: str, likelihood: str = ADD_ONE) -> str:
    return scores_from_counts(
        doc_counts(train_docs, "m,"), term_counts(train_docs, "m,"), docs, likelihood
    )


def scores(train_docs: str, docs: str, likelihood: str = ADD_ONE) -> str:
    return scores_by_model(only_model(train_docs), only_model(docs), likelihood)


def ranked(scored: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY m, doc_id ORDER BY round(log_score, 9) DESC, candidate)::INT AS rank
        FROM {scored}
    )"""


def top_predictions(scored: str) -> str:
    return f"(SELECT m, doc_id, candidate AS predicted, log_score FROM {ranked(scored)} WHERE rank = 1)"


def top_two_classes(scored: str) -> str:
    return f"""(
        SELECT doc_id, any_value(candidate) FILTER (rank = 1) AS predicted,
               any_value(candidate) FILTER (rank = 2) AS runner_up,
               any_value(log_score) FILTER (rank = 1) - any_value(log_score) FILTER (rank = 2) AS margin
        FROM {ranked(scored)} GROUP BY ALL
    )"""


def with_posterior(scored: str) -> str:
    return f"""(
        SELECT *, odds / sum(odds) OVER (PARTITION BY doc_id) AS posterior
        FROM (SELECT *, exp(log_score - max(log_score) OVER (PARTITION BY doc_id)) AS odds FROM {scored})
    )"""


def held_out_predictions(scored: str) -> str:
    return f"(SELECT doc_id, label, predicted, log_score FROM test_docs JOIN {top_predictions(scored)} USING (doc_id))"


PREDICTIONS = held_out_predictions(scores(TRAIN, TEST))


def _metrics(counts: str) -> str:
    return f"""(
        SELECT *, {ratio('2 * "precision" * recall', '"precision" + recall')} AS f1
        FROM (SELECT *, {ratio("tp", "tp + fp")} AS "precision", {ratio("tp", "tp + fn")} AS recall FROM {counts})
    )"""


def metrics_by_run(predictions: str) -> str:
    """Compute metrics per run and class: ``run_name, label, tp, fp, fn, precision, recall, f1``."""
    return _metrics(f"""(
        WITH judged AS MATERIALIZED (
            SELECT run_name, label AS truth, predicted FROM {predictions} WHERE label IS NOT NULL
        ),
        seen AS (SELECT run_name, truth AS label FROM judged UNION SELECT run_name, predicted FROM judged)
        SELECT run_name, label, count(*) FILTER (truth = label AND predicted = label) AS tp,
               count(*) FILTER (truth != label AND predicted = label) AS fp,
               count(*) FILTER (truth = label AND predicted != label) AS fn
        FROM seen JOIN judged USING (run_name) GROUP BY ALL
    )""")


def macro_by_run(metrics: str) -> str:
    avg_exprs = ", ".join(
        f'coalesce(avg("{name}"), {NAN}) AS "{name}"'
        for name in ("precision", "recall", "f1")
    )
    return f"(SELECT run_name, {avg_exprs} FROM {metrics} GROUP BY ALL)"


def micro_by_run(metrics: str) -> str:
    run_totals = f"(SELECT run_name, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM {metrics} GROUP BY ALL)"
    return f"(SELECT * EXCLUDE (tp, fp, fn) FROM {_metrics(run_totals)})"


def report_by_run(predictions: str, runs: str) -> str:
    return f"""(
        WITH per_class AS MATERIALIZED (SELECT * FROM {runs} LEFT JOIN {metrics_by_run(predictions)} USING (run_name))
        SELECT run_name, scope, label, unnest(['precision', 'recall', 'f1']) AS metric,
               unnest(["precision", recall, f1]) AS value
        FROM (
            SELECT 'class' AS scope, * FROM per_class WHERE label IS NOT NULL
            UNION ALL BY NAME SELECT 'macro' AS scope, * FROM {macro_by_run("per_class")}
            UNION ALL BY NAME SELECT 'micro' AS scope, * FROM {micro_by_run("per_class")}
        )
    )"""


def report(predictions: str) -> str:
    run_report = report_by_run(
        f"(SELECT '' AS run_name, * FROM {predictions})", "(SELECT '' AS run_name)"
    )
    return f"(SELECT * EXCLUDE (run_name) FROM {run_report})"
