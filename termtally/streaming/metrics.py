"""Streaming per-class metrics for runs whose predictions are still being written."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators.evaluation import (
    class_metrics,
    confusion_counts,
    sum_confusion_counts,
)
from termtally.sources.batches import BatchTable
from termtally.sources.stored_outputs import validate_predictions
from termtally.streaming.base import StreamJob

_SCHEMA = "run_name string, label string, tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double"


class RunningMetrics(StreamJob):
    """Maintains cumulative confusion counts and metrics per run and class from ``(run_name, file_name, line)`` rows.

    The aggregates do not grow with the number of input lines, so each batch of ``metrics`` stores a full snapshot.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.metrics = BatchTable(spark, f"{output_dir}/metrics", _SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = (
            validate_predictions(batch_df)
            .quarantine(self.folder, f"stream-{batch_id}")
            .rows
        )
        batch_counts = confusion_counts(predictions, ["run_name"])
        prev_counts = self.metrics.rows_of(batch_id - 1).select(batch_counts.columns)
        self.metrics.add(
            batch_id,
            class_metrics(
                sum_confusion_counts(batch_counts.union(prev_counts), ["run_name"])
            ),
        )

    def result(self) -> DataFrame:
        return self.metrics.rows_of(self.metrics.n_batches() - 1)
