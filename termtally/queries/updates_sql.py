"""DuckDB SQL equivalents of the queries in :mod:`termtally.queries.updates`."""

from termtally.queries import sql_parts as sql

MERGE_INTO_STORED_MODEL = f"""
    SELECT kind, label, term, sum(n)::BIGINT AS n FROM (
        {sql.model_rows(sql.STORED_DOC_COUNTS, sql.STORED_TERM_COUNTS)}
        UNION ALL {sql.model_rows(sql.doc_counts(sql.TRAIN), sql.term_counts(sql.TRAIN))}
    ) GROUP BY ALL
"""

REGROUP_STORED_CLASSES = f"""
    WITH renamed(label, new_label) AS (
        VALUES ('Dravel', 'dravel'), ('i4207', 'velsk'), ('brizum', 'velsk'), ('osk tarn', 'osk-tarn')
    )
    SELECT kind, coalesce(new_label, label) AS label, term, sum(n)::BIGINT AS n
    FROM {sql.model_rows(sql.STORED_DOC_COUNTS, sql.STORED_TERM_COUNTS)} stored LEFT JOIN renamed USING (label)
    WHERE stored.label != 'old-bulk' GROUP BY ALL
"""

APPLY_TRAINING_CHANGES = f"""
    WITH edited AS MATERIALIZED {sql.EDITED_TRAIN}
    SELECT * FROM {sql.model_rows(sql.doc_counts("edited"), sql.term_counts("edited"))}
"""

RECLASSIFY_AFTER_CHANGES = f"""
    SELECT doc_id, a.predicted AS old_predicted, a.log_score AS old_score, b.predicted AS new_predicted,
           b.log_score AS new_score
    FROM {sql.PREDICTIONS} a JOIN {sql.top_predictions(sql.scores(sql.EDITED_TRAIN, sql.TEST))} b USING (doc_id)
    WHERE a.predicted != b.predicted
"""

RETRAIN_FROM_REVIEWS = f"""
    WITH added AS MATERIALIZED (
        SELECT label, tokens FROM {sql.FEED} JOIN {sql.REVIEWED} USING (doc_id) SEMI JOIN train_docs USING (label)
    ),
    enlarged AS (SELECT label, tokens FROM {sql.TRAIN} UNION ALL FROM added)
    SELECT label, (SELECT count(*) FROM added WHERE added.label = a.label) AS n_added, count(*) AS n_test,
           count(*) FILTER (a.predicted = label) AS correct_before,
           count(*) FILTER (b.predicted = label) AS correct_after
    FROM {sql.PREDICTIONS} a JOIN {sql.top_predictions(sql.scores("enlarged", sql.TEST))} b USING (doc_id)
    WHERE label IS NOT NULL GROUP BY label
"""

_STORED_SCORES = sql.scores_from_counts(
    *map(sql.only_model, (sql.STORED_DOC_COUNTS, sql.STORED_TERM_COUNTS, sql.TEST))
)
_ACCURACY_COUNTS = (
    "count(label) AS n_test, count(*) FILTER (predicted = label) AS n_correct"
)

PROMOTE_BETTER_MODEL = f"""
    SELECT *, {sql.ratio("n_correct", "n_test")} AS accuracy,
           row_number() OVER (ORDER BY n_correct DESC, model != 'stored') = 1 AS in_use
    FROM (
        SELECT 'stored' AS model, {_ACCURACY_COUNTS} FROM {sql.held_out_predictions(_STORED_SCORES)}
        UNION ALL SELECT 'retrained', {_ACCURACY_COUNTS} FROM {sql.PREDICTIONS}
    )
"""
