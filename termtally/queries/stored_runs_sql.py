"""DuckDB reference SQL for the exact queries in :mod:`termtally.queries.stored_runs`."""

from termtally.queries import sql_parts as sql

_METRICS = sql.metrics_by_run(sql.STORED_PREDICTIONS)

_DEDUPLICATED_PREDICTIONS = f"""(
    SELECT run_name, label, doc_name, min(predicted) AS predicted FROM {sql.STORED_PREDICTIONS} p
    GROUP BY run_name, label, doc_name HAVING count(DISTINCT p.predicted) = 1
)"""

OBSERVED_CLASSES = f"SELECT run_name, label FROM {_METRICS}"

CONFUSION_COUNTS = f"SELECT run_name, label, tp, fp, fn FROM {_METRICS}"

CLASS_METRICS = f"SELECT * FROM {_METRICS}"

MACRO_METRICS = f"SELECT * FROM {sql.macro_by_run(_METRICS)}"

MICRO_METRICS = f"SELECT * FROM {sql.micro_by_run(_METRICS)}"

CONFUSION_MATRIX = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY run_name, label) AS share_of_label,
           n / sum(n) OVER (PARTITION BY run_name, predicted) AS share_of_predicted
    FROM (SELECT run_name, label, predicted, count(*) AS n FROM {sql.STORED_PREDICTIONS} GROUP BY ALL)
"""

COMPARE_RUNS = f"""
    SELECT *, {sql.ratio("(only_a - only_b) ** 2", "only_a + only_b")} AS mcnemar FROM (
        SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_docs,
               count(*) FILTER (a.predicted = b.predicted) AS n_agree,
               count(*) FILTER (a.predicted = label AND b.predicted = label) AS both_right,
               count(*) FILTER (a.predicted = label AND b.predicted != label) AS only_a,
               count(*) FILTER (a.predicted != label AND b.predicted = label) AS only_b
        FROM {_DEDUPLICATED_PREDICTIONS} a JOIN {_DEDUPLICATED_PREDICTIONS} b USING (label, doc_name) WHERE a.run_name < b.run_name GROUP BY ALL
    )
"""

VOTE_ACROSS_RUNS = f"""
    SELECT *, sum(n_votes) OVER (PARTITION BY label, doc_name)::BIGINT AS n_runs
    FROM (SELECT label, doc_name, predicted, count(*) AS n_votes FROM {_DEDUPLICATED_PREDICTIONS} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY label, doc_name ORDER BY n_votes DESC, predicted) = 1
"""
