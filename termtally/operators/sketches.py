"""Profile a labelled corpus in one scan with fixed-size sketches, avoiding exact counts of the full vocabulary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.documents import occurrences
from termtally.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15

# A frequent-items sketch with m counters has an error of less than 3/m of the stream length.
_FREQUENT_ITEMS_ERROR_FACTOR = 3


def vocabulary_sizes(docs: DataFrame) -> DataFrame:
    """Estimate vocabulary sizes with HyperLogLog.

    Returns ``scope, label, n_tokens, vocab_estimate``: one ``class`` row per label, and an ``all`` row for their union.
    """
    per_class = materialize(
        occurrences(docs)
        .groupBy("label")
        .agg(
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg("term", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    overall = per_class.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_class.withColumn("scope", F.lit("class")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    return combined.select(
        "scope",
        "label",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("vocab_estimate"),
    )


def frequent_terms(docs: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Return ``label, term, n_estimate, n_tokens`` for terms that make up at least ``min_share`` of a class's tokens.

    Estimates are accurate to within ``max_error`` of the class's token count, and no term with a share below
    ``min_share - max_error`` is reported. To guarantee this, the sketch is sized for half of ``max_error`` and the
    threshold is set midway between the two shares.
    """
    threshold = min_share - max_error / 2
    n_reported = math.ceil(1 / (min_share - max_error))
    n_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (max_error / 2))
    top_terms = F.expr(f"approx_top_k(term, {n_reported}, {n_counters})")
    terms = docs.select("label", F.explode("tokens").alias("term"))
    per_class = terms.groupBy("label").agg(
        top_terms.alias("top"), F.count("*").alias("n_tokens")
    )
    estimates = per_class.select(
        "label", F.inline("top").alias("term", "n_estimate"), "n_tokens"
    )
    return estimates.filter(F.col("n_estimate") >= threshold * F.col("n_tokens"))
