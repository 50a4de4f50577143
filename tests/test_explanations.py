"""Tests for prediction explanations: top contributing terms and shuffle volume."""

import math

import pytest
from pyspark.sql import functions as F

from termtally import scorer_for, tokenize
from termtally.operators.documents import tokenize_lines
from termtally.operators.explanations import explain_predictions
from termtally.operators.model import CountModel
from termtally.operators.weights import BROADCAST_BYTES_SETTING
from tests.support import assert_rows, measured, create_texts_df

# Both classes have 9 tokens and 3 distinct terms, so a token's weight is the log ratio of its add-one smoothed counts.
TRAIN = [(1, "a", "x x x x x x y y rare"), (2, "b", "y y y y y y x x n\xa0b")]
TWO_TERM_BUDGET = 200


@pytest.fixture
def scorer_within(spark, configure):
    def build_scorer(broadcast_bytes):
        configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        return scorer_for(CountModel.fit(create_texts_df(spark, TRAIN)))

    return build_scorer


def test_shuffles_documents_once_without_shuffling_frequent_terms(spark, scorer_within):
    scorer = scorer_within(TWO_TERM_BUDGET)
    n_docs = 200
    doc_length = 1000
    tokens = F.expr(
        f"transform(sequence(1, {doc_length}), i -> if(xxhash64(id, i) < 0, 'x', 'y'))"
    )
    docs = spark.range(n_docs, numPartitions=3).select(
        (F.col("id") * 2).alias("doc_id"), tokens.alias("tokens")
    )
    with measured(spark) as metrics:
        assert len(explain_predictions(docs, scorer, 5).collect()) == 2 * n_docs
    # Each document's text, weight sums and top two classes are shuffled once, as is the non-broadcast tail table.
    assert metrics.rows_shuffled <= 3 * n_docs + scorer.table.tail.count()
    assert metrics.bytes_shuffled < n_docs * doc_length


@pytest.mark.parametrize(
    ("budget", "settings"),
    [
        (1 << 20, {}),
        (0, {}),
        (TWO_TERM_BUDGET, {}),
        (TWO_TERM_BUDGET, {"spark.sql.adaptive.enabled": False}),
        (TWO_TERM_BUDGET, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}),
        (TWO_TERM_BUDGET, {"spark.sql.unionOutputPartitioning": False}),
    ],
    ids=[
        "no tail",
        "no head",
        "head and tail",
        "not adaptive",
        "broadcast tail",
        "plain union",
    ],
)
def test_edge_case_explanations_are_consistent_across_query_plans(
    spark, configure, scorer_within, budget, settings
):
    for key, value in settings.items():
        configure(key, value)
    texts = [
        (1, " x\r\nrare\tx\n\nnew y "),
        (2, "n\xa0b"),
        (3, "y x y"),
        (3, "y x y"),
        (4, None),
        (5, " \n"),
    ]
    texts += [(None, "x"), (6, "z z \x00")]
    docs = tokenize(
        create_texts_df(spark, [(doc_id, None, text) for doc_id, text in texts]),
        "doc_id",
    )
    common_weight = math.log(7 / 3)
    rare_weight = math.log(2)
    assert_rows(
        explain_predictions(docs, scorer_within(budget), 3),
        [
            (1, 1, "a", "b", "x", 2, 2 * common_weight),
            (1, 2, "a", "b", "rare", 1, rare_weight),
            (1, 3, "a", "b", "new", 1, 0.0),
            (2, 1, "b", "a", "n\xa0b", 1, rare_weight),
            (3, 1, "b", "a", "y", 2, 2 * common_weight),
            (3, 2, "b", "a", "y", 2, 2 * common_weight),
            (3, 3, "b", "a", "x", 1, -common_weight),
            (6, 1, "a", "b", "\x00", 1, 0.0),
            (6, 2, "a", "b", "z z", 1, 0.0),
        ],
    )


def test_term_with_internal_whitespace_is_not_split(spark, scorer_within):
    docs = tokenize_lines(create_texts_df(spark, [(1, None, "x\ny \ty")]), "doc_id")
    assert_rows(
        explain_predictions(docs, scorer_within(TWO_TERM_BUDGET), 3),
        [(1, 1, "a", "b", "x", 1, math.log(7 / 3)), (1, 2, "a", "b", "y \ty", 1, 0.0)],
    )
