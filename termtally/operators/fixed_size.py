"""A compressed model whose size does not grow with the vocabulary.

Each class keeps its exact totals and its most frequent terms, keyed by a 64-bit hash so that entries are also
fixed-size. All other terms share one *residual* weight: the average contribution the pruned entries would have made to
such a term. Scoring them as unseen would penalize the most heavily pruned classes. Unlike feature hashing, this never
assigns a frequent term's count to a rare term, and it is exact as long as the vocabulary fits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import constant
from termtally.joins import broadcast_if_few_rows
from termtally.operators.classes import (
    Classes,
    collect_per_class,
    summarize_class_counts,
)
from termtally.operators.documents import occurrences
from termtally.operators.model import CountModel
from termtally.operators.scoring import Scorer
from termtally.operators.weights import WeightTable

_LEVELS_PER_DOUBLING = 8
_SHARDS_PER_LEVEL = 1024


def _hashed_term() -> Column:
    return F.when(F.col("term").isNotNull(), F.xxhash64("term"))


def _mark_frequent(entries: DataFrame, k: int) -> DataFrame:
    """Add an ``is_kept`` flag that is true for at most ``k`` entries per class, prioritizing the most frequent.

    The cutoff comes from a bounded-size histogram, because ranking would sort a class's vocabulary in one task.
    """
    level = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    ranked = entries.withColumn(
        "priority", level * _SHARDS_PER_LEVEL + F.pmod("term", F.lit(_SHARDS_PER_LEVEL))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("label").orderBy(F.desc("priority"))
    )
    histogram = (
        ranked.groupBy("label", "priority")
        .count()
        .withColumn("n_so_far", cumulative_count)
    )
    cutoffs = (
        histogram.filter(F.col("n_so_far") <= k)
        .groupBy("label")
        .agg(F.min("priority").alias("cut"))
    )
    is_kept = F.coalesce(F.col("priority") >= F.col("cut"), F.lit(False)).alias(
        "is_kept"
    )
    return ranked.join(broadcast_if_few_rows(cutoffs), "label", "left").select(
        *entries.columns, is_kept
    )


def _residual_weights(flagged_entries: DataFrame, n_tokens: float) -> DataFrame:
    """Return ``label, residual``: the mean weight over all training tokens with no retained entry in the class.

    Weights use leave-one-out counts, so each token is treated as if it came from a new document.
    """
    n = F.col("n")
    corpus_count = F.col("n_everywhere")
    with_totals = flagged_entries.withColumn(
        "n_everywhere", F.sum("n").over(Window.partitionBy("term"))
    )
    pruned_weight = F.sum(
        F.when(~F.col("is_kept"), (corpus_count - n) * F.log1p(n) + n * F.log(n))
    )
    n_without_entry = n_tokens - F.sum(
        F.when(F.col("is_kept"), corpus_count).otherwise(0)
    )
    return with_totals.groupBy("label").agg(
        F.try_divide(pruned_weight, n_without_entry).alias("residual")
    )


def compress_model(model: CountModel, entries_per_class: int) -> DataFrame:
    """Compress a model to a fixed size: hashed term counts plus one totals row (null ``term``) per class."""
    entries = model.term_counts.withColumn("term", _hashed_term())
    totals = summarize_class_counts(model.counts).withColumn("residual", F.lit(0.0))
    if any(c.vocab_size >= entries_per_class for c in model.classes.stats):
        flagged_entries = _mark_frequent(entries, entries_per_class - 1)
        residuals = _residual_weights(
            flagged_entries, sum(c.n_tokens for c in model.classes.stats)
        )
        entries = flagged_entries.filter("is_kept").drop("is_kept")
        totals = (
            totals.drop("residual")
            .join(residuals, "label", "left")
            .fillna({"residual": 0.0})
        )
    return entries.unionByName(totals, allowMissingColumns=True)


def fixed_size_scorer(compressed_model: DataFrame) -> Scorer:
    """Build a scorer from the output of :func:`compress_model`."""
    is_entry = F.col("term").isNotNull()
    classes = Classes.collect(
        compressed_model.filter(~is_entry).drop("term", "n", "residual")
    )
    residuals = dict(
        collect_per_class(
            compressed_model.filter(~is_entry).select("label", "residual")
        )
    )
    weight = F.log1p("n") - constant(residuals, "map<string, double>")[F.col("label")]
    return Scorer(
        classes,
        WeightTable.from_cells(
            compressed_model.filter(is_entry).select("label", "term", "n"),
            classes,
            weight,
        ),
        slope=lambda c: c.log_unseen + residuals[c.label],
        features=lambda docs: occurrences(docs).withColumn("term", _hashed_term()),
    )
