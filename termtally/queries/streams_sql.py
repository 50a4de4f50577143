"""DuckDB reference SQL for the final results of :mod:`termtally.queries.streams`, computed as a single batch."""

from termtally.queries import sql_parts as sql
from termtally.queries.corpora_sql import SHIPPED_FILES

_CLASSIFIED_FEED = f"{sql.FEED} JOIN {sql.top_predictions(sql.scores(sql.TRAIN, sql.FEED))} USING (doc_id)"

STREAM_CLASSIFY = f"SELECT doc_id, predicted, log_score FROM {_CLASSIFIED_FEED}"

STREAM_CLASSIFY_DAILY_MODEL = f"""
    WITH dated AS (SELECT received_on AS m, * FROM {sql.FEED}),
    nightly AS MATERIALIZED {sql.training_sets_as_of("(SELECT DISTINCT m FROM dated)")}
    SELECT doc_id, m AS model_date, predicted, log_score
    FROM {sql.top_predictions(sql.scores_by_model("nightly", "(FROM dated)"))}
"""

_HOUR = f"date_trunc('hour', {sql.utc('coalesce(written_at, received_at)')})"

STREAM_CLASS_VOLUME = f"""
    SELECT {_HOUR} AS hour_start, predicted, count(*) AS n_docs,
           count(*) FILTER ({sql.utc("received_at")} >= {_HOUR} + INTERVAL 1 HOUR) AS n_late
    FROM {_CLASSIFIED_FEED} GROUP BY ALL
"""

STREAM_REVIEW_ACCURACY = f"""
    SELECT received_on, count(*) AS n_docs, count(label) AS n_reviewed,
           count(*) FILTER (predicted = label) AS n_correct,
           {sql.ratio("n_correct", "n_reviewed")} AS accuracy
    FROM {_CLASSIFIED_FEED} LEFT JOIN {sql.REVIEWED} USING (doc_id) GROUP BY received_on
"""

STREAM_ASSEMBLE_AND_CLASSIFY = f"""
    SELECT path, n_lines, len(tokens) AS n_terms, predicted, log_score
    FROM {SHIPPED_FILES} JOIN {sql.top_predictions(sql.scores(sql.TRAIN, SHIPPED_FILES))} USING (doc_id)
"""

STREAM_TRAIN_COUNTS = f"""
    SELECT * FROM {sql.model_rows(sql.doc_counts(sql.TRAIN_FILES), sql.term_counts(sql.TRAIN_FILES))}
"""

STREAM_TRAINING_CHANGES = f"""
    SELECT label, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens,
           list_unique(flatten(list(tokens)))::BIGINT AS vocab_size
    FROM {sql.EDITED_TRAIN} GROUP BY label
"""

STREAM_CLASS_METRICS = f"SELECT * FROM {sql.metrics_by_run(sql.STORED_PREDICTIONS)}"
