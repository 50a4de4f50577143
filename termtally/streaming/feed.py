"""Streaming classification of a ``doc_id, text, written_at, received_at`` feed. Rows sharing an ID are duplicates."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.errors import StorageError
from termtally.functions.numeric import safe_divide
from termtally.functions.times import utc_date, utc_hour
from termtally.operators.counting import explode_terms_with_doc_marker
from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.history import point_in_time_scorer, compact_history
from termtally.operators.model import CountModel
from termtally.operators.scoring import Scorer, scorer_for
from termtally.operators.top_k import latest_per_key
from termtally.plans.maintenance import history_table
from termtally.sources.batches import BatchTable
from termtally.sources.scratch import materialize, new_scratch_path
from termtally.streaming.base import StatefulJob, spread
from termtally.streaming.revisions import FACT_FIELDS, compute_revisions

_PREDICTIONS_SCHEMA = "doc_id bigint, predicted string, log_score double"
_DATED_PREDICTIONS_SCHEMA = (
    "doc_id bigint, model_date date, predicted string, log_score double"
)
_DAILY_METRICS = ("n_docs", "n_reviewed", "n_correct")


def _predict(
    scorer: Scorer, df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    docs = tokenize(spread(df), "doc_id", *passthrough_cols)
    return scorer.narrowed_to(docs).predict(docs)


class FeedClassifier(StatefulJob):
    """Stores one prediction per document, even with late or duplicate input. Requires only ``doc_id`` and ``text``."""

    def __init__(self, model: CountModel, folder: str):
        super().__init__(
            model.counts.sparkSession, folder, _PREDICTIONS_SCHEMA, _PREDICTIONS_SCHEMA
        )
        self._scorer = scorer_for(model)

    def condense(self, rows: DataFrame) -> DataFrame:
        return _predict(self._scorer, rows)

    def accumulate(self, condensed: DataFrame) -> DataFrame:
        return condensed.dropDuplicates(["doc_id"])

    def result(self) -> DataFrame:
        return self.updates.read().drop("batch")


class _RecentHistory(NamedTuple):
    """A snapshot of the model history from ``first_date`` onwards, taken after ``n_refreshes`` refreshes."""

    n_refreshes: int
    first_date: datetime.date
    rows: DataFrame


class DailyModelClassifier(StatefulJob):
    """Classifies each document with the model in effect on the UTC date it was received.

    Nightly refreshes of ``history`` take effect without a restart. After each refresh, everything before the last
    ``recent_days`` is compacted into one model, so the data read per batch does not grow with the history. Only
    batches containing an older document read the full history.
    """

    def __init__(self, history: BatchTable, folder: str, recent_days: int = 7):
        super().__init__(
            history.spark, folder, _DATED_PREDICTIONS_SCHEMA, _DATED_PREDICTIONS_SCHEMA
        )
        if not history.n_batches():
            raise StorageError(f"no model history is saved in {history.path}")
        self._history = history
        self._recent_span = datetime.timedelta(recent_days)
        self._recent: _RecentHistory | None = None

    def condense(self, rows: DataFrame) -> DataFrame:
        docs = tokenize(
            spread(rows), "doc_id", utc_date("received_at").alias("version")
        )
        lookup_keys = materialize(
            docs.select("version", explode_terms_with_doc_marker()).distinct()
        )
        history = self._history_for(
            *lookup_keys.agg(F.min("version"), F.max("version")).first()
        )
        return (
            point_in_time_scorer(history, lookup_keys)
            .predict(docs)
            .withColumnRenamed("version", "model_date")
        )

    def accumulate(self, condensed: DataFrame) -> DataFrame:
        return condensed.dropDuplicates(["doc_id"])

    def result(self) -> DataFrame:
        return self.updates.read().drop("batch")

    def _history_for(
        self, min_date: datetime.date | None, max_date: datetime.date | None
    ) -> DataFrame:
        """Return a model history covering ``min_date`` to ``max_date``, inclusive."""
        if min_date is None or max_date - min_date > self._recent_span:
            return self._history.read()
        n_refreshes = self._history.n_batches()
        if self._recent is None or self._recent.n_refreshes != n_refreshes:
            start = max_date - self._recent_span
            table = history_table(self.spark, new_scratch_path(self.spark, "recent"))
            self._recent = _RecentHistory(
                n_refreshes,
                start,
                table.add(0, compact_history(self._history.read(), start)),
            )
        return (
            self._recent.rows
            if min_date >= self._recent.first_date
            else self._history.read()
        )


class ClassVolume(StatefulJob):
    """Counts documents by predicted class and UTC hour of ``written_at``, falling back to ``received_at`` if null.

    A late document updates the count for its hour, no matter how old, and is also counted in ``n_late``.
    """

    def __init__(self, model: CountModel, folder: str):
        docs_schema = (
            "doc_id bigint, hour_start timestamp, predicted string, is_late boolean"
        )
        volume_schema = (
            "hour_start timestamp, predicted string, n_docs bigint, n_late bigint"
        )
        super().__init__(model.counts.sparkSession, folder, docs_schema, volume_schema)
        self._scorer = scorer_for(model)

    def condense(self, rows: DataFrame) -> DataFrame:
        hour = utc_hour(F.coalesce("written_at", "received_at"))
        return _predict(
            self._scorer,
            rows,
            hour.alias("hour_start"),
            (utc_hour("received_at") > hour).alias("is_late"),
        )

    def accumulate(self, condensed: DataFrame) -> DataFrame:
        hourly = condensed.dropDuplicates(["doc_id"]).groupBy("hour_start", "predicted")
        return hourly.agg(
            F.count("*").alias("n_docs"), F.count_if("is_late").alias("n_late")
        )

    def result(self) -> DataFrame:
        return latest_per_key(
            self.updates.read(), ["hour_start", "predicted"], "batch"
        ).drop("batch")


def _compute_daily_deltas(revisions: DataFrame) -> DataFrame:
    """Compute signed deltas to the daily metrics from prediction and review revisions."""

    def get_fact(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    deltas = revisions.groupBy("doc_id", "sign").agg(
        utc_date(F.timestamp_micros(get_fact("prediction", "time"))).alias(
            "received_on"
        ),
        F.col("sign").alias("n_docs"),
        F.when(get_fact("review", "label").isNotNull(), F.col("sign"))
        .otherwise(0)
        .alias("n_reviewed"),
        F.when(
            get_fact("review", "label") == get_fact("prediction", "label"),
            F.col("sign"),
        )
        .otherwise(0)
        .alias("n_correct"),
    )
    return deltas.filter(F.col("received_on").isNotNull()).select(
        "received_on", *_DAILY_METRICS
    )


class ReviewAccuracy(StatefulJob):
    """Tracks daily prediction accuracy against the latest review of each document.

    Reviews can arrive before their document or arbitrarily late, which rules out a time-bounded stream-stream join.
    Instead, the state holds each document's prediction and latest review, and each batch adds its documents' new
    contributions to the daily metrics and retracts their previous ones. Each batch of ``daily`` is a full snapshot.
    """

    def __init__(self, model: CountModel, folder: str):
        facts_schema = f"{FACT_FIELDS}, label binary"
        super().__init__(
            model.counts.sparkSession, folder, facts_schema, f"{facts_schema}, sign int"
        )
        self._scorer = scorer_for(model)
        daily_schema = ", ".join(
            ["received_on date", *(f"{name} bigint" for name in _DAILY_METRICS)]
        )
        self.daily = BatchTable(self.spark, f"{folder}/daily", daily_schema)

    @staticmethod
    def events(feed: DataFrame, reviews: DataFrame) -> DataFrame:
        """Union the feed with the ``review_id, doc_id, label, reviewed_at`` stream to build the job's input."""
        return feed.select("doc_id", "text", "received_at").unionByName(
            filter_labelled(reviews), allowMissingColumns=True
        )

    def condense(self, rows: DataFrame) -> DataFrame:
        is_review = F.col("review_id").isNotNull()
        predictions = _predict(self._scorer, rows.filter(~is_review), "received_at")
        reviews = latest_per_key(
            rows.filter(is_review), ["doc_id"], "reviewed_at", "review_id"
        )
        return (
            predictions.select(
                "doc_id",
                F.lit("prediction"),
                F.unix_micros("received_at"),
                F.lit(0),
                "predicted",
            )
            .union(
                reviews.select(
                    "doc_id",
                    F.lit("review"),
                    F.unix_micros("reviewed_at"),
                    "review_id",
                    "label",
                )
            )
            .toDF("doc_id", "kind", "time", "serial", "label")
        )

    def accumulate(self, condensed: DataFrame) -> DataFrame:
        return compute_revisions(condensed)

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        by_day = (
            self.daily.rows_of(batch_id - 1)
            .union(_compute_daily_deltas(updates))
            .groupBy("received_on")
        )
        self.daily.add(
            batch_id, by_day.agg(*(F.sum(name).alias(name) for name in _DAILY_METRICS))
        )

    def result(self) -> DataFrame:
        return self.daily.rows_of(self.daily.n_batches() - 1).withColumn(
            "accuracy", safe_divide("n_correct", "n_reviewed")
        )
