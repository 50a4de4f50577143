"""Store a model's history as a table of deltas for point-in-time queries.

A *history* has ``kind, since, label, term, n`` rows that sum to the model as of any date. Each row is effective from
``since``, or from the start if that is null. A year of daily models therefore costs far less than 365 snapshots, and a
correction is one appended row. Rows of kind ``counts`` are count table rows. Rows of kind ``totals`` hold per-class
statistics, named in ``term``, so that using a day's model does not require aggregating the whole vocabulary.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import constant
from termtally.joins import broadcast_if_small, key_bytes
from termtally.operators.classes import (
    CLASS_STAT_COLUMNS,
    Classes,
    collect_per_class,
    summarize_class_counts,
)
from termtally.operators.model import CountModel
from termtally.operators.scoring import Scorer, add_one_scorer

HISTORY_SCHEMA = "kind string, since date, label string, term string, n bigint"


def _sum_nonzero_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n")).filter(F.col("n") != 0)


def _class_stat_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute the change in each class's statistics per date, using only the counts affected by ``deltas``."""
    running_window = Window.partitionBy("label", "term").orderBy("since")
    with_baseline = deltas.join(
        counts.withColumnRenamed("n", "n_at_start"), ["label", "term"], "left"
    )
    states = with_baseline.withColumn(
        "n_after", F.coalesce("n_at_start", F.lit(0)) + F.sum("n").over(running_window)
    )
    is_term, n = F.col("term").isNotNull(), F.col("n")
    vocab_delta = F.when(
        is_term,
        (F.col("n_after") != 0).cast("int") - (F.col("n_after") != n).cast("int"),
    )
    stat_deltas = (
        F.when(~is_term, n),
        F.when(is_term, n),
        vocab_delta,
        vocab_delta * F.octet_length("term"),
    )
    return states.groupBy("since", "label").agg(
        *(F.sum(x).alias(name) for name, x in zip(CLASS_STAT_COLUMNS, stat_deltas))
    )


def build_count_history(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Build a history from a count table and ``(since, label, term, n)`` deltas, unique per date, label and term."""
    stats = _class_stat_deltas(counts, deltas).unionByName(
        summarize_class_counts(counts), allowMissingColumns=True
    )
    totals = stats.unpivot(["since", "label"], list(CLASS_STAT_COLUMNS), "term", "n")
    totals = totals.withColumns(
        {"n": F.col("n").cast("bigint"), "kind": F.lit("totals")}
    )
    return (
        deltas.unionByName(counts, allowMissingColumns=True)
        .withColumn("kind", F.lit("counts"))
        .unionByName(totals)
    )


def history_corrections(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows to append to the ``stored`` history to reconcile it with ``current``."""
    return _sum_nonzero_counts(
        current.unionByName(stored.withColumn("n", -F.col("n"))),
        "kind",
        "since",
        "label",
        "term",
    )


def compact_history(history: DataFrame, date: datetime.date) -> DataFrame:
    """Merge all rows effective on or before ``date`` into the baseline. Models from ``date`` onwards are unchanged."""
    compacted_since = F.when(F.col("since") > F.lit(date), F.col("since"))
    return _sum_nonzero_counts(
        history.withColumn("since", compacted_since), "kind", "since", "label", "term"
    )


def _is_effective_on(kind: str, date: Column) -> Column:
    return (F.col("kind") == kind) & (
        F.col("since").isNull() | (F.col("since") <= date)
    )


def model_as_of(history: DataFrame, date: datetime.date) -> CountModel:
    """Reconstruct the model as of ``date``."""
    return CountModel(
        _sum_nonzero_counts(
            history.filter(_is_effective_on("counts", F.lit(date))), "label", "term"
        )
    )


def point_in_time_scorer(history: DataFrame, lookup_keys: DataFrame) -> Scorer:
    """Build a scorer that scores each document with the model as of its ``version`` date.

    ``lookup_keys`` lists the distinct ``(version, term)`` pairs to be scored, including a null term for each date.
    Weights are computed only for those keys, so they scale with the documents rather than dates times vocabulary.
    """
    bytes_by_day = dict(
        collect_per_class(
            lookup_keys.groupBy(F.unix_date("version")).agg(key_bytes("term"))
        )
    )
    version_date = F.explode(
        F.transform(constant(list(bytes_by_day), "array<int>"), F.date_from_unix_date)
    )
    totals = history.withColumn("version", version_date).filter(
        _is_effective_on("totals", F.col("version"))
    )
    stat_aggs = (
        F.sum(F.when(F.col("term") == name, F.col("n")).otherwise(0)).alias(name)
        for name in CLASS_STAT_COLUMNS
    )
    matched = history.join(
        broadcast_if_small(lookup_keys, sum(bytes_by_day.values())), "term"
    )
    counts = _sum_nonzero_counts(
        matched.filter(_is_effective_on("counts", F.col("version"))),
        "version",
        "label",
        "term",
    )
    return add_one_scorer(
        counts, Classes.collect(totals.groupBy("version", "label").agg(*stat_aggs))
    )
