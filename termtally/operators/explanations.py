"""Explain predictions and select low-confidence documents for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.documents import term_frequencies
from termtally.operators.scoring import Scorer, top_two_classes
from termtally.operators.top_k import top_k
from termtally.operators.weights import class_weight_at


def _with_top_two_classes(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Join documents to their top two classes as ``doc_id, first, second, tokens``, partitioned by ``doc_id``.

    Tokens are shuffled as a sorted, newline-delimited string, which compresses far better than an array. This is safe
    because no term is empty or contains a newline. The shuffle hash join's build side holds just three numbers per
    document in a partition, and avoids sorting the text rows.
    """
    texts = docs.select(
        "doc_id", F.array_join(F.sort_array("tokens"), "\n").alias("text")
    )
    top_two = top_two_classes(docs, scorer).drop("margin").hint("shuffle_hash")
    return (
        texts.join(top_two, "doc_id")
        .withColumn("tokens", F.array_remove(F.split("text", "\n"), ""))
        .drop("text")
    )


def explain_predictions(docs: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Find the ``k`` terms in each document that most favour its predicted class over the runner-up.

    Returns ``doc_id, rank, predicted, runner_up, term, tf, weight``, where ``weight`` is the contribution of all
    occurrences of the term to the margin. Empty documents and single-class models produce no rows.
    """

    def log_likelihood(class_index_col: str) -> Column:
        return class_weight_at(F.col(class_index_col)) + F.get(
            scorer.slopes, class_index_col
        )

    docs = docs.select("doc_id", "tokens").filter(F.lit(len(scorer.labels) > 1))
    frequencies = term_frequencies(_with_top_two_classes(docs, scorer)).filter(
        F.col("position").isNotNull()
    )
    terms = scorer.table.attach(frequencies, shuffled_by="doc_id")
    weight = F.col("tf") * (log_likelihood("first") - log_likelihood("second"))
    weighted_terms = terms.select(
        "doc_id", "first", "second", "term", "tf", weight.alias("weight")
    )
    return top_k(
        weighted_terms, "doc_id", k, F.round("weight", 9).desc(), "term"
    ).select(
        "doc_id",
        "rank",
        scorer.label_at("first").alias("predicted"),
        scorer.label_at("second").alias("runner_up"),
        "term",
        "tf",
        "weight",
    )


def least_confident_predictions(docs: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Find the ``k`` documents with the smallest margin for each predicted class.

    Returns ``predicted, rank, doc_id, runner_up, margin``. Single-class models produce no rows.
    """
    top_two = top_two_classes(
        docs.select("doc_id", "tokens").filter(F.lit(len(scorer.labels) > 1)), scorer
    )
    return top_k(top_two, "first", k, F.round("margin", 6), "doc_id").select(
        scorer.label_at("first").alias("predicted"),
        "rank",
        "doc_id",
        scorer.label_at("second").alias("runner_up"),
        "margin",
    )
