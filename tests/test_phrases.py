"""Tests for phrase training and scoring, covering count correctness and shuffle volume."""

import math

import pytest
from pyspark.sql import functions as F

from termtally import tokenize
from termtally.operators.class_parts import partition_by_class
from termtally.operators.documents import tokenize_lines
from termtally.operators.variants import phrase_scorer
from termtally.operators.weights import BROADCAST_BYTES_SETTING
from tests.support import assert_rows, measured, create_texts_df

# The phrases are "x x" (19 times) and "y z" (5 times). Including x, y and z, there are 54 occurrences of 5 terms.
TRAIN = [(1, "a", "x " * 20), (2, "a", "y z " * 5)]
TERM_AND_PHRASE_BUDGET = 200


@pytest.fixture
def scorer_within(spark, configure):
    def train_scorer(budget):
        configure(BROADCAST_BYTES_SETTING, budget)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        return phrase_scorer(create_texts_df(spark, TRAIN), 5)

    return train_scorer


def test_rare_bigram_counts_are_shuffled_once(spark):
    n_docs, vocab_size, doc_length = 300, 200, 60
    words = F.transform(
        F.sequence(F.lit(1), F.lit(doc_length)),
        lambda i: F.pmod(F.xxhash64("id", i), vocab_size),
    )
    texts_df = spark.range(n_docs, numPartitions=3).select(
        (F.col("id") % 4).cast("string").alias("label"),
        F.array_join(words.cast("array<string>"), " ").alias("text"),
    )
    with measured(spark) as metrics:
        phrase_scorer(texts_df, 5)
    assert metrics.rows_shuffled < 1.25 * n_docs * doc_length


def test_phrase_counts_aggregate_across_classes_partitions_and_edge_case_rows(spark):
    # "x y" reaches the phrase threshold only if the duplicate row is counted. "y x" would with the unlabelled row.
    train_rows = [(1, "a", "x y")] * 2 + [
        (2, "a", "x\ty"),
        (3, "a", None),
        (4, "b", "x y x y"),
        (5, "b", " "),
    ]
    train_rows += [(6, None, "y x " * 9), (7, "mute", None), (7, "mute", "")]
    scorer = phrase_scorer(create_texts_df(spark, train_rows).repartition(5), 5)
    class_stats = [
        (c.label, c.n_docs, c.n_tokens, c.vocab_size) for c in scorer.classes.stats
    ]
    assert_rows(
        class_stats, [("a", 4.0, 9.0, 3), ("b", 2.0, 6.0, 3), ("mute", 2.0, 0.0, 0)]
    )
    docs = tokenize(
        create_texts_df(spark, [(1, None, "x y"), (2, None, "y x"), (3, None, None)]),
        "doc_id",
    )
    assert_rows(
        scorer.predict(docs),
        [(i, "a", math.log(p / 2)) for i, p in [(1, 1 / 27), (2, 1 / 9), (3, 1)]],
    )


@pytest.mark.parametrize(
    "train",
    [[], [(1, None, "x y")], [(1, "a", None)]],
    ids=["empty", "unlabelled", "null text"],
)
def test_training_without_terms_predicts_null(spark, train):
    docs = tokenize(create_texts_df(spark, [(1, None, "x y")]), "doc_id")
    assert_rows(
        phrase_scorer(create_texts_df(spark, train), 5).predict(docs), [(1, None, None)]
    )


@pytest.mark.parametrize("n_partitions", [3, 9])
def test_partition_by_class_scales_partition_count_and_balances_skewed_class(
    spark, n_partitions
):
    is_long = F.col("id") % 5 == 0
    texts_df = spark.range(20_000, numPartitions=n_partitions).select(
        F.when(is_long, "long")
        .otherwise((F.col("id") % 7).cast("string"))
        .alias("label"),
        F.concat_ws(" ", "id", F.when(is_long, F.lit("x " * 100))).alias("text"),
    )
    partitioned_df, n_output_partitions = partition_by_class(texts_df)
    sizes = [
        n
        for _, n in partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("text")))
        .collect()
    ]
    assert len(sizes) == n_output_partitions == 2 * n_partitions
    assert max(sizes) < 1.25 * sum(sizes) / n_output_partitions
    assert_rows(partitioned_df.drop("part"), texts_df)


@pytest.mark.parametrize(("n_repeats", "n_moves"), [(1, 1), (200, 3)])
def test_unknown_bigram_is_shuffled_once_and_repeats_are_preaggregated(
    spark, scorer_within, n_repeats, n_moves
):
    scorer = scorer_within(TERM_AND_PHRASE_BUDGET)
    n_docs = 100
    texts_df = spark.range(n_docs, numPartitions=3).withColumn(
        "text", F.lit("x y x z " * n_repeats + "x")
    )
    with measured(spark) as metrics:
        assert len(scorer.predict(tokenize(texts_df, "id")).collect()) == n_docs
    # Each document has four unknown bigrams. Its partial sums are shuffled once and its two rare terms three times.
    # The vocabulary tail is shuffled twice.
    assert (
        metrics.rows_shuffled
        <= (4 * n_moves + 1 + 2 * 3) * n_docs + 2 * scorer.table.tail.count()
    )


def test_frequent_terms_are_broadcast_once(spark, scorer_within):
    docs = tokenize(create_texts_df(spark, [(1, None, "x x y z")]), "doc_id")
    predictions_df = scorer_within(TERM_AND_PHRASE_BUDGET).predict(docs)
    predictions_df.collect()
    final_plan = (
        predictions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("- BroadcastExchange") == 1


@pytest.mark.parametrize(
    "budget",
    [1 << 20, 0, TERM_AND_PHRASE_BUDGET],
    ids=["no tail", "no head", "head and tail"],
)
def test_edge_case_document_scores_are_independent_of_broadcast_budget(
    spark, scorer_within, budget
):
    def build_expected_row(doc_id, *counts):
        return doc_id, "a", sum((math.log((n + 1) / 59) for n in counts), 0.0)

    scorer = scorer_within(budget)
    texts = [
        (1, "y z\ny z x x"),
        (2, "y z"),
        (2, "y z"),
        (3, "new z y"),
        (4, None),
        (5, " "),
        (6, "z"),
        (None, "y z"),
    ]
    assert_rows(
        scorer.predict(
            tokenize(
                create_texts_df(
                    spark, [(doc_id, None, text) for doc_id, text in texts]
                ),
                "doc_id",
            )
        ),
        [
            build_expected_row(1, 5, 5, 5, 5, 5, 5, 20, 20, 19),
            build_expected_row(2, 5, 5, 5),
            build_expected_row(3, 0, 5, 5),
            build_expected_row(4),
            build_expected_row(5),
            build_expected_row(6, 5),
            build_expected_row(None, 5, 5, 5),
        ],
    )
    line_docs = tokenize_lines(
        create_texts_df(spark, [(1, None, "y z\nx"), (2, None, "z y\nx")]), "doc_id"
    )
    assert_rows(
        scorer.predict(line_docs),
        [build_expected_row(1, 5, 20), build_expected_row(2, 20)],
    )
