"""Analyses of stored runs: rows of ``run_name, label, doc_name, predicted, log_score``.

Documents are keyed by true label and name. For voting and run comparison, duplicate predictions within a run count
once, and a run's predictions for a document are discarded if they conflict.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import safe_divide

_DOCUMENT_KEY = ["label", "doc_name"]
_QUANTILE_ACCURACY = 1000


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return ``label, doc_name, run_name, predicted`` with at most one row per document and run, dropping conflicts."""
    distinct = predictions.select(*_DOCUMENT_KEY, "run_name", "predicted").distinct()
    # Duplicates are removed before this shuffle, and every later groupBy on the document key reuses its partitioning.
    per_run = distinct.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY, "run_name")
    counted = per_run.agg(
        F.min("predicted").alias("predicted"), F.count("*").alias("n_classes")
    )
    return counted.filter(F.col("n_classes") == 1).drop("n_classes")


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Select the class predicted by the most runs for each document. Ties go to the smallest label.

    Returns ``label, doc_name, predicted, n_votes, n_runs``.
    """
    votes = (
        deduplicate_predictions(predictions)
        .groupBy(*_DOCUMENT_KEY, "predicted")
        .agg(F.count("*").alias("n_votes"))
    )
    return votes.groupBy(*_DOCUMENT_KEY).agg(
        F.min(F.struct(-F.col("n_votes"), "predicted"))["predicted"].alias("predicted"),
        F.max("n_votes").alias("n_votes"),
        F.sum("n_votes").alias("n_runs"),
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compute agreement, correctness counts and McNemar's statistic for each pair of runs on their shared documents.

    Documents are first aggregated by the pattern of which runs agreed and which were correct. There are few distinct
    patterns, so run pairs are generated per pattern rather than per document.
    """
    votes_by_doc = (
        deduplicate_predictions(predictions)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("run_name", "predicted"))).alias(
                "ballot"
            )
        )
    )
    pattern = F.transform(
        "ballot",
        lambda vote: F.struct(
            vote["run_name"].alias("run"),
            F.array_position("ballot.predicted", vote["predicted"]).alias("camp"),
            (vote["predicted"] == F.col("label")).alias("right"),
        ),
    )
    pairs = (
        votes_by_doc.groupBy(pattern.alias("pattern"))
        .agg(F.count("*").alias("n"))
        .withColumn("a", F.explode("pattern"))
        .withColumn(
            "b",
            F.explode(F.filter("pattern", lambda other: other["run"] > F.col("a.run"))),
        )
    )

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    contingency = pairs.groupBy(
        F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")
    ).agg(
        F.sum("n").alias("n_docs"),
        count_docs_where(F.col("a.camp") == F.col("b.camp")).alias("n_agree"),
        count_docs_where(a_correct & b_correct).alias("both_right"),
        count_docs_where(a_correct & ~b_correct).alias("only_a"),
        count_docs_where(~a_correct & b_correct).alias("only_b"),
    )
    difference = (F.col("only_a") - F.col("only_b")).cast("double")
    return contingency.withColumn(
        "mcnemar",
        safe_divide(difference * difference, F.col("only_a") + F.col("only_b")),
    )


def score_quantiles(predictions: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of the finite scores, with a rank error of at most 0.1%.

    Returns ``run_name, predicted, percentile, n_scores, log_score``.
    """
    quantiles = F.percentile_approx(
        "log_score", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    groups = (
        predictions.filter(F.abs("log_score") < float("inf"))
        .groupBy("run_name", "predicted")
        .agg(
            F.count("*").alias("n_scores"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
    )
    exploded = groups.select(
        "*", F.explode("quantiles").alias("percentile", "log_score")
    )
    return exploded.select(
        "run_name", "predicted", "percentile", "n_scores", "log_score"
    )


def bootstrap_intervals(
    predictions: DataFrame, confidence_level: float = 0.95, n_resamples: int = 4000
) -> DataFrame:
    """Compute deterministic bootstrap confidence intervals for ``accuracy`` and ``macro_recall``.

    Returns ``run_name, metric, value, low, high``.

    Both metrics depend only on the hits and misses per class. Resampling the rows is therefore equivalent to a
    multinomial draw over those counts, and the input is scanned once regardless of the number of resamples.
    """
    tail_probs = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def bootstrap_run(class_counts: pa.Table) -> pa.Table:
        def compute_metrics(counts: np.ndarray) -> tuple[float, float]:
            hits, misses = counts.reshape(2, -1)
            support = hits + misses
            return (
                hits.sum() / support.sum(),
                (hits[support > 0] / support[support > 0]).mean(),
            )

        class_counts = class_counts.sort_by("label")
        run_name = class_counts["run_name"][0].as_py()
        observed = np.concatenate(
            [class_counts["hits"].to_numpy(), class_counts["misses"].to_numpy()]
        )
        n_rows = observed.sum()
        rng = np.random.default_rng(zlib.crc32(run_name.encode()))
        replicates = [
            compute_metrics(rng.multinomial(n_rows, observed / n_rows))
            for _ in range(n_resamples)
        ]
        low, high = np.quantile(replicates, tail_probs, axis=0, method="inverted_cdf")
        keys = {"run_name": [run_name] * 2, "metric": ["accuracy", "macro_recall"]}
        return pa.table(
            {**keys, "value": compute_metrics(observed), "low": low, "high": high}
        )

    is_correct = F.col("label") == F.col("predicted")
    per_class = predictions.groupBy("run_name", "label")
    outcome_counts = per_class.agg(
        F.count_if(is_correct).alias("hits"), F.count_if(~is_correct).alias("misses")
    )
    schema = "run_name string, metric string, value double, low double, high double"
    return outcome_counts.groupBy("run_name").applyInArrow(bootstrap_run, schema)
