"""Tests for model variants and model evaluation, using small tables with hand-computed results."""

import math

import pytest

from termtally.queries.catalog import all_queries
from tests.awkward_tables import write_table
from tests.support import assert_rows, instant

TEXTS, FEED = "doc_id label text", "doc_id text"
LOG_HALF = math.log(1 / 2)

# The two classes are symmetric, so their scores tie on "x z" and the empty text. Ties resolve to class a.
SYMMETRIC_TABLES = {
    "train_docs": (TEXTS, [(1, "a", "x x y"), (2, "b", "y z z"), (3, None, "new")]),
    "test_docs": (
        TEXTS,
        [(1, "a", "x x y new"), (2, "b", "z"), (3, "b", "x z"), (4, "a", "")],
    ),
}

# Each class has one exclusive term. The minority class c appears last, and out-of-vocabulary terms favour it.
IMBALANCED_TABLES = {
    "train_docs": (
        f"{TEXTS} written_at",
        [
            (0, "a", "x", instant("2024-01-31T23:59")),
            (5, "b", "z", instant("2024-01-01")),
            (1, "a", "x", instant("2024-02-01")),
            (6, "b", "z", instant("2024-02-29")),
            (2, "c", "w", instant("2024-04-01")),
            (3, None, "w", instant("2024-03-01")),
        ],
    ),
    "test_docs": (
        TEXTS,
        [
            (1, "a", "x"),
            (2, "b", "z"),
            (3, "c", "w"),
            (4, None, "x"),
            (5, "c", "new new"),
        ],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table, (columns, rows) in tables.items():
            write_table(tmp_path / f"{table}.parquet", columns, rows)
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def symmetric_predictions(predicted_labels, scores):
    return list(zip([1, 2, 3, 4], "abba", predicted_labels, scores))


@pytest.mark.parametrize(
    ("name", "products"),
    [
        ("textbook_classify", [1 / 24, 1 / 4, 1 / 24, 1 / 2]),
        ("complement_classify", [6 * 6 * 3, 6, 6 * 2, 1]),
        (
            "bernoulli_classify",
            [11**n_matching / 12**3 / 2 for n_matching in (3, 2, 1, 1)],
        ),
    ],
)
def test_variants_ignore_unknown_terms_and_break_ties_by_label(run, name, products):
    assert_rows(
        run(name, **SYMMETRIC_TABLES),
        symmetric_predictions("abaa", map(math.log, products)),
    )


def test_tfidf_downweights_repeated_and_shared_terms(run):
    idf = 1 + math.log(3 / 2)
    tfidf = (1 + math.log(2)) * idf
    log_own, log_shared, log_other = (
        math.log((weight + 1) / (tfidf + 3)) for weight in (tfidf, 1, 0)
    )
    scores = [
        LOG_HALF + tfidf * log_own + log_shared,
        LOG_HALF + idf * log_own,
        LOG_HALF + idf * (log_own + log_other),
        LOG_HALF,
    ]
    assert_rows(
        run("tfidf_classify", **SYMMETRIC_TABLES), symmetric_predictions("abaa", scores)
    )


def test_bigram_requires_five_occurrences_including_overlaps(run):
    train = [(1, "a", "x x x x x x"), (2, "b", "y y y y y")]
    test = [(1, "a", "x\nx"), (2, "b", "y y"), (3, None, "x y")]
    assert_rows(
        run("bigram_classify", train_docs=(TEXTS, train), test_docs=(TEXTS, test)),
        [
            (1, "a", "a", LOG_HALF + math.log(7 * 7 * 6 / 13**3)),
            (2, "b", "b", LOG_HALF),
            (3, None, "b", math.log(1 / 12)),
        ],
    )


def test_macro_f1_is_nan_for_fold_with_unseen_class(run):
    expected = [(0, 2, 2, 1.0, 1.0), (1, 2, 2, 1.0, 1.0), (2, 1, 0, 0.0, math.nan)]
    assert_rows(run("cross_validate", **IMBALANCED_TABLES), expected)


def test_leave_one_out_drops_single_document_class(run):
    correct = [
        (doc_id, label, label, math.log(1 / 4), False)
        for doc_id, label in zip([0, 1, 5, 6], "aabb")
    ]
    assert_rows(
        run("leave_one_out_predictions", **IMBALANCED_TABLES),
        [*correct, (2, "c", "a", math.log(1 / 6), True)],
    )


def test_monthly_backtest_trains_only_on_earlier_months(run):
    assert_rows(
        run("monthly_backtest", **IMBALANCED_TABLES),
        [("2024-02", 2, 2, 2, 1.0), ("2024-04", 4, 1, 0, 0.0)],
    )


def test_learning_curve_improves_as_classes_are_added(run):
    counts = [(1, 1, 1), (2, 2, 1), (4, 3, 3), (8, 5, 4), (16, 5, 4)]
    assert_rows(
        run("learning_curve", **IMBALANCED_TABLES),
        [(size, n_train, 4, n, n / 4) for size, n_train, n in counts],
    )


def test_pruning_drops_minority_class_then_all_classes(run):
    counts = [(1, 3, 4), (2, 2, 2), (5, 0, 0), (10, 0, 0)]
    assert_rows(
        run("prune_model", **IMBALANCED_TABLES),
        [(min_count, n_rows, 4, n, n / 4) for min_count, n_rows, n in counts],
    )


def test_global_smoothing_misclassifies_minority_class_at_lower_alpha(run):
    n_correct = {"class": [4, 4, 4, 4, 2], "global": [4, 4, 3, 3, 2]}
    expected = [
        (alpha, vocabulary, 4, n, n / 4)
        for vocabulary, counts in n_correct.items()
        for alpha, n in zip([0.01, 0.1, 0.5, 1.0, 2.0], counts)
    ]
    assert_rows(run("tune_smoothing", **IMBALANCED_TABLES), expected)


def test_auc_gives_half_credit_to_tied_margins(run):
    assert_rows(
        run("class_ranking_quality", **SYMMETRIC_TABLES),
        [(label, 2, 2, 7 / 8, 5 / 6) for label in "ab"],
    )


def test_self_training_pseudo_labels_document_after_another_increases_its_margin(run):
    # The initial margins, 10 ln 3 and 9 ln 3, straddle the threshold of 10. The final denominators are 17 and 14.
    feed = [(1, "x " * 10 + "new")] * 2 + [(2, "z " * 9)]
    products = [(13 * 2) ** 2 / 17**4 / 2, 12 / 14 / 2, 12 / 14**2 / 2, 1 / 2]
    actual = run("self_training", **SYMMETRIC_TABLES, incoming_docs=(FEED, feed))
    assert_rows(actual, symmetric_predictions("abba", map(math.log, products)))


def test_em_splits_tied_document_term_counts_evenly_between_classes(run):
    actual = run(
        "semi_supervised_em",
        **SYMMETRIC_TABLES,
        incoming_docs=(FEED, [(1, "y new")] * 2),
    )
    assert_rows(actual, [(1, "a", LOG_HALF + math.log(1.6 * 0.6 / 4.4**2))])


def test_single_term_feed_triples_prior_odds_in_each_of_ten_iterations(run):
    actual = run(
        "estimate_feed_priors", **SYMMETRIC_TABLES, incoming_docs=(FEED, [(1, "x")] * 2)
    )
    assert_rows(actual, [("a", 0.5, 3**10 / (3**10 + 1)), ("b", 0.5, 1 / (3**10 + 1))])


def test_assemble_documents_deduplicates_lines_by_offset(run):
    lines = [
        ("t/a/f", 0, "y X"),
        ("t/a/f", 0, "y X"),
        ("t/a/f", 4, "y X"),
        ("t/a/f", 8, ""),
        ("g", 0, " \t"),
    ]
    actual = run("assemble_documents", shipped_lines=("path byte_offset line", lines))
    assert_rows(
        actual, [("t/a/f", "a", "f", 3, 4, "X X y y"), ("g", None, "g", 1, 0, "")]
    )
