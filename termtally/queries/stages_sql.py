"""DuckDB reference SQL for the queries in :mod:`termtally.queries.stages`."""

from termtally.queries import sql_parts as sql

RESUME_STOPPED_RUN = f"""
    SELECT path, label, doc_name, predicted, log_score
    FROM {sql.TEST_FILES} JOIN {sql.top_predictions(sql.scores(sql.TRAIN_FILES, sql.TEST_FILES))} USING (doc_id)
"""

TRAIN_CLASSIFY_EVALUATE = f"SELECT * FROM {sql.report(f'({RESUME_STOPPED_RUN})')}"

COUNT_CLASS_DOCUMENTS = f"SELECT * FROM {sql.doc_counts(sql.TRAIN_FILES)}"

COUNT_CLASS_TERMS = f"SELECT * FROM {sql.term_counts(sql.TRAIN_FILES)}"

PREPARE_TEST_DOCUMENTS = f"""
    SELECT path, label, doc_name, len(tokens) AS n_terms, coalesce(array_to_string(list_sort(tokens), ' '), '') AS terms
    FROM {sql.TEST_FILES}
"""

_LINE_SCORES = sql.scores_from_counts(
    *map(sql.only_model, (sql.STORED_DOC_COUNTS, sql.STORED_TERM_COUNTS, "waiting"))
)

PREDICT_FROM_STORED_MODEL = f"""
    WITH waiting AS (SELECT DISTINCT line AS doc_id, label, doc_name, tokens FROM {sql.STORED_DOCUMENTS})
    SELECT label, doc_name, candidate AS predicted, log_score FROM waiting JOIN {_LINE_SCORES} USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY label, doc_name ORDER BY round(log_score, 9) DESC, candidate) = 1
"""

EVALUATE_STORED_PREDICTIONS = f"""
    SELECT * FROM {sql.report_by_run(sql.STORED_PREDICTIONS, "(SELECT DISTINCT run_name FROM prediction_lines)")}
"""
