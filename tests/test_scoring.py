import logging
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termtally import CountModel, scorer_for, tokenize
from termtally.errors import InvalidInputError
from termtally.joins import broadcast_if_few_rows
from termtally.operators import model as estimates
from termtally.operators.classes import collect_per_class
from termtally.operators.documents import term_frequencies, explode_terms_and_bigrams
from termtally.operators.scoring import lookup_likelihoods, score_documents, top_classes
from tests import worked_example as example
from tests.support import assert_rows, create_texts_df


@pytest.fixture(scope="module")
def model(spark):
    return CountModel.fit(create_texts_df(spark, example.as_rows(example.TRAIN)))


@pytest.fixture(scope="module")
def held_out(spark):
    return tokenize(create_texts_df(spark, example.as_rows(example.TEST)), "doc_id")


def predict(spark, train_rows, *texts):
    model = CountModel.fit(
        create_texts_df(spark, [(i, *row) for i, row in enumerate(train_rows)])
    )
    return scorer_for(model).predict(
        tokenize(
            create_texts_df(spark, [(i, None, t) for i, t in enumerate(texts)]),
            "doc_id",
        )
    )


def test_probabilities_match_worked_example(model):
    assert_rows(
        estimates.class_priors(model.doc_counts),
        [("china", 3, 3 / 4), ("japan", 1, 1 / 4)],
    )
    assert_rows(
        estimates.class_totals(model.term_counts),
        [("china", 8, 4, 12, 1 / 12), ("japan", 3, 3, 6, 1 / 6)],
    )
    probs_df = estimates.term_likelihoods(model.term_counts)
    assert_rows(
        probs_df.filter("term = 'Chinese'"),
        [("china", "Chinese", 5, 1 / 2), ("japan", "Chinese", 1, 1 / 3)],
    )
    assert_rows(probs_df.groupBy("label").sum("p"), [("china", 1.0), ("japan", 1.0)])


def test_scores_match_worked_example(model, held_out):
    priors = {"china": 3 / 4, "japan": 1 / 4}
    expected = [
        (doc_id, label, math.log(priors[label]), math.log(p))
        for doc_id, joint_probs in enumerate(example.JOINT_PROBABILITIES.values())
        for label, p in joint_probs.items()
    ]
    assert_rows(score_documents(held_out, model), expected)


def test_summed_log_likelihoods_match_scores_minus_priors(model, held_out):
    sums_df = (
        lookup_likelihoods(held_out, model)
        .groupBy("doc_id", "candidate")
        .agg(F.sum(F.col("tf") * F.log("p")))
    )
    assert_rows(
        sums_df,
        score_documents(held_out, model).selectExpr(
            "doc_id", "candidate", "log_score - log_prior"
        ),
    )


def test_top_classes_returns_all_when_k_exceeds_class_count(model, held_out):
    assert_rows(
        top_classes(held_out.filter("doc_id = 1"), scorer_for(model), 3),
        [
            (1, 1, "china", math.log(1 / 16), 9 / 11),
            (1, 2, "japan", math.log(1 / 72), 2 / 11),
        ],
    )


def test_documents_without_terms_are_scored_on_priors(spark, model):
    docs = tokenize(
        create_texts_df(spark, [(1, None, None), (2, None, ""), (3, None, " \n")]),
        "doc_id",
    )
    assert_rows(
        scorer_for(model).predict(docs),
        [(doc_id, "china", math.log(3 / 4)) for doc_id in (1, 2, 3)],
    )


def test_duplicate_documents_produce_one_prediction(spark, model):
    texts_df = create_texts_df(
        spark, [(1, None, "Chinese Beijing")] * 7 + [(2, None, None)] * 2
    )
    docs = tokenize(texts_df.repartition(3), "doc_id")
    assert_rows(
        scorer_for(model).predict(docs),
        [(1, "china", math.log(1 / 16)), (2, "china", math.log(3 / 4))],
    )


def test_ties_resolve_to_smallest_label_regardless_of_term_order(spark):
    train_rows = [
        ("b", "x y y z z z z"),
        ("a", "x x x x y z z"),
        ("B", "x x y y y y z"),
    ]
    predictions_df = predict(
        spark, train_rows, "x y z " * 50, "z y x " * 50, "y " * 50 + "x z " * 50
    )
    assert {row.predicted for row in predictions_df.collect()} == {"B"}


def test_class_without_terms_affects_priors_but_is_never_predicted(spark):
    train_rows = [("mute", ""), ("mute", None), ("a", "x"), (None, "x")]
    assert_rows(predict(spark, train_rows, ""), [(0, "a", math.log(1 / 3))])


def test_model_without_terms_predicts_null(spark):
    assert_rows(predict(spark, [("mute", "")], "x"), [(0, None, None)])


def test_predict_rejects_conflicting_passthrough_column(model, held_out):
    with pytest.raises(InvalidInputError, match="amount"):
        scorer_for(model).predict(held_out.withColumn("Amount", F.lit(9.99)))


def test_validation_reports_classes_without_terms(spark, caplog):
    model = CountModel.fit(create_texts_df(spark, [(1, "a", "x"), (2, "mute", " ")]))
    with caplog.at_level(logging.WARNING):
        model.validate()
    assert "'mute'" in caplog.text
    with pytest.raises(InvalidInputError, match="'mute'"):
        model.validate(strict=True)


def test_validation_rejects_empty_training_set(spark):
    with pytest.raises(InvalidInputError, match="empty"):
        CountModel.fit(create_texts_df(spark, [(1, None, "x")])).validate()


def test_term_frequencies_match_python_counter(spark):
    texts = ["b a b c b a", "a", "", "z " * 5000]
    expected = [
        (i, *item)
        for i, text in enumerate(texts)
        for item in Counter(text.split()).items() or [(None, None)]
    ]
    docs = tokenize(
        create_texts_df(spark, [(i, None, text) for i, text in enumerate(texts)]),
        "doc_id",
    )
    assert_rows(term_frequencies(docs).drop("position"), expected)


def test_bigrams_overlap_and_span_lines(spark):
    docs = tokenize(
        create_texts_df(spark, [(1, None, "a a\na b"), (2, None, None)]), "doc_id"
    )
    expected = [
        (1, term) for term in ("a", "a", "a", "b", "a a", "a a", "a b", None)
    ] + [(2, None)]
    assert_rows(explode_terms_and_bigrams(docs).drop("position"), expected)


def test_per_class_row_limit_is_checked_before_collect_or_broadcast(spark):
    with pytest.raises(InvalidInputError, match="more than 5 classes"):
        collect_per_class(spark.range(6), limit=5)
    large_df = spark.range(6)
    assert broadcast_if_few_rows(large_df, limit=5) is large_df
    assert_rows(broadcast_if_few_rows(large_df, limit=6), large_df)
