"""Tests for queries with no SQL equivalent, validated against brute-force results or held-out accuracy."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtally import CountModel, scorer_for, tokenize
from termtally.operators import calibration, discovery, logistic, sketches
from termtally.operators.caching import cached_documents, cached_term_sets
from termtally.operators.fixed_size import fixed_size_scorer, compress_model
from termtally.operators.logistic import LogisticModel
from termtally.operators.weights import BROADCAST_BYTES_SETTING
from termtally.queries import (
    classification_sql,
    quality,
    sql_parts,
    stored_runs,
    terms,
    unlabelled,
    variants,
)
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import materialize
from tests.support import assert_rows, measured, rows_of, run_sql, create_texts_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(sql, data_dir):
    return rows_of(run_sql(sql, data_dir))


def term_counts_by_class(data_dir):
    counts_by_class = defaultdict(Counter)
    for label, tokens in select(
        f"SELECT label, tokens FROM {sql_parts.TRAIN}", data_dir
    ):
        counts_by_class[label].update(tokens)
    return counts_by_class


def accuracy(rows):
    return np.mean(
        [label == predicted for _, label, predicted, *_ in rows if label is not None]
    )


def assert_frequent_terms(rows, counts_by_class):
    estimates = {(row.label, row.term): row for row in rows}
    for label, term_counts in counts_by_class.items():
        n_tokens = term_counts.total()
        assert all(
            (label, term) in estimates
            for term, n in term_counts.items()
            if n >= 0.005 * n_tokens
        )
    for (label, term), row in estimates.items():
        assert row.n_tokens == counts_by_class[label].total()
        assert counts_by_class[label][term] >= 0.004 * row.n_tokens
        assert (
            abs(row.n_estimate - counts_by_class[label][term]) <= 0.001 * row.n_tokens
        )


def test_vocabulary_sizes(spark, data_dir):
    counts_by_group = {
        ("class", label): counts
        for label, counts in term_counts_by_class(data_dir).items()
    }
    counts_by_group["all", None] = sum(counts_by_group.values(), Counter())
    rows = terms.approx_vocabulary_sizes(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, counts.total()) for key, counts in counts_by_group.items()],
    )
    for row in rows:
        assert row.vocab_estimate == pytest.approx(
            len(counts_by_group[row.scope, row.label]), rel=0.03
        )


def test_frequent_terms(spark, data_dir):
    assert_frequent_terms(
        terms.approx_frequent_terms(spark, data_dir).collect(),
        term_counts_by_class(data_dir),
    )


def test_frequent_terms_when_sketch_capacity_is_exceeded(spark):
    term_counts = Counter(
        {f"rare{i}": 1 for i in range(97_000)}
        | {"above": 501, "below": 399, "common": 2100}
    )
    tokens = (
        np.random.default_rng(0)
        .permutation(list(term_counts.elements()))
        .reshape(100, -1)
    )
    docs = tokenize(
        create_texts_df(
            spark, [(i, "a", " ".join(row)) for i, row in enumerate(tokens)]
        ),
        "label",
    )
    assert_frequent_terms(
        sketches.frequent_terms(docs, 0.005, 0.001).collect(), {"a": term_counts}
    )


def test_score_quantiles(spark, data_dir):
    sql = f"""
        SELECT run_name, predicted, list(log_score ORDER BY log_score)
        FROM {sql_parts.STORED_PREDICTIONS} WHERE isfinite(log_score) GROUP BY ALL
    """
    groups = {
        (run, predicted): scores for run, predicted, scores in select(sql, data_dir)
    }
    rows = stored_runs.approx_score_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (*key, percentile) for key in groups for percentile in stored_runs.PERCENTILES
    }
    for row in rows:
        scores = groups[row.run_name, row.predicted]
        ranks = [
            rank for rank, score in enumerate(scores, start=1) if score == row.log_score
        ]
        assert row.n_scores == len(scores)
        assert (
            min(abs(rank - len(scores) * row.percentile / 100) for rank in ranks)
            <= 0.01 * len(scores) + 1
        )


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir):
    rows = stored_runs.bootstrap_metric_intervals(spark, data_dir).collect()
    assert_rows(stored_runs.bootstrap_metric_intervals(spark, data_dir), rows)
    sql = f"SELECT run_name, list(label), list(label = predicted) FROM {sql_parts.STORED_PREDICTIONS} GROUP BY ALL"
    runs = select(sql, data_dir)
    rng = np.random.default_rng(1)
    assert len(rows) == 2 * len(runs)

    def get_metrics(labels, hits):
        support = np.bincount(labels)
        n_correct = np.bincount(labels, hits)
        return {
            "accuracy": hits.mean(),
            "macro_recall": np.mean(n_correct[support > 0] / support[support > 0]),
        }

    for run, label_names, outcomes in runs:
        labels, hits = np.unique(label_names, return_inverse=True)[1], np.array(
            outcomes
        )
        samples = [
            get_metrics(labels[idx], hits[idx])
            for idx in rng.integers(len(hits), size=(3000, len(hits)))
        ]
        for row in (row for row in rows if row.run_name == run):
            bounds = np.percentile([s[row.metric] for s in samples], [1, 5, 95, 99]) + [
                -1e-9,
                1e-9,
                -1e-9,
                1e-9,
            ]
            assert row.value == pytest.approx(get_metrics(labels, hits)[row.metric])
            assert (
                bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
            )


def test_fit_temperature_minimizes_log_loss(spark, data_dir):
    sql = f"""
        SELECT list(log_score), any_value(log_score) FILTER (candidate = label) AS own
        FROM ({classification_sql.SCORE_DOCUMENTS}) GROUP BY doc_id HAVING own IS NOT NULL
    """
    scores, true_scores = map(np.array, zip(*select(sql, data_dir)))

    def loss(temperature):
        return np.mean(
            np.logaddexp.reduce(scores / temperature, axis=1)
            - true_scores / temperature
        )

    (fit,) = quality.fit_temperature(spark, data_dir).collect()
    assert (fit.n_docs, fit.loss_before, fit.loss_after) == pytest.approx(
        (len(true_scores), loss(1), loss(fit.temperature))
    )
    candidates = np.clip(
        [
            *np.geomspace(0.1, 1000, 200),
            fit.temperature * 0.9999,
            fit.temperature * 1.0001,
        ],
        0.1,
        1000,
    )
    assert fit.loss_after <= min(map(loss, candidates)) + 1e-12


@pytest.mark.parametrize(
    ("label", "text", "temperature"),
    [("a", "x", 0.1), ("a", "x " * 5000, 0.1), ("b", "x", 1000), ("a", "", 1)],
)
def test_fit_temperature_boundary_cases(spark, label, text, temperature):
    scorer = scorer_for(
        CountModel.fit(create_texts_df(spark, [(1, "a", "x"), (2, "b", "y")]))
    )
    docs = tokenize(create_texts_df(spark, [(1, label, text)]), "doc_id", "label")
    assert calibration.fit_temperature(
        docs, scorer, 0.1, 1000
    ).temperature == pytest.approx(temperature)


def test_fit_temperature_without_known_labels(spark):
    scorer = scorer_for(CountModel.fit(create_texts_df(spark, [(1, "a", "x")])))
    docs = tokenize(create_texts_df(spark, [(1, "other", "x")]), "doc_id", "label")
    assert_rows(
        [calibration.fit_temperature(docs, scorer, 0.1, 1000)],
        [(0, 1.0, math.nan, math.nan)],
    )


def test_fixed_size_model_is_exact_when_vocabulary_fits(spark, data_dir):
    expected = select(classification_sql.PREDICT, data_dir)
    assert_rows(
        variants.fixed_size_model_classify(spark, data_dir),
        [row[:3] for row in expected],
    )


def test_fixed_size_model_retains_most_frequent_terms(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    compressed = compress_model(dataset.model(), entries_per_class=1000)
    retained_counts = defaultdict(list)
    for row in compressed.collect():
        retained_counts[row.label].append(row.n)
    for label, term_counts in term_counts_by_class(sample_dir).items():
        counts = sorted(filter(None, retained_counts[label]), reverse=True)
        assert min(len(term_counts), 990) <= len(retained_counts[label]) <= 1000
        assert counts == sorted(term_counts.values(), reverse=True)[: len(counts)]
    predictions = (
        fixed_size_scorer(compressed)
        .predict(dataset.docs("test_docs", "label"))
        .collect()
    )
    assert (
        accuracy(predictions)
        >= accuracy(select(classification_sql.PREDICT, sample_dir)) - 0.05
    )


def test_fixed_size_model_approximates_exact_model_when_vocabulary_exceeds_budget(
    spark,
):
    dataset = Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    model = dataset.model()
    docs = dataset.docs("test_docs")
    exact_predictions = dict(
        scorer_for(model).predict(docs).select("doc_id", "predicted").collect()
    )
    compressed = materialize(
        compress_model(model, max(c.vocab_size for c in model.classes.stats) // 10)
    )
    predictions = fixed_size_scorer(compressed).predict(docs).collect()
    assert len(predictions) == len(exact_predictions)
    assert (
        0
        < np.mean(
            [row.predicted != exact_predictions[row.doc_id] for row in predictions]
        )
        <= 0.05
    )


def pairs_of_documents():
    """Return 102 single-term documents, with each term appearing in two of them."""
    return [(i, "ab"[i // 2 % 2], f"term{i // 2}") for i in range(102)]


def rare_signal_in_common_noise():
    """Return a corpus with 20,000 class-balanced noise terms in ten documents each and predictive terms in five."""
    noise = [" ".join(f"noise{block}-{i}" for i in range(100)) for block in range(200)]
    return [(i, "ab"[i % 2], f"{noise[i // 10]} telling{i % 400}") for i in range(2000)]


@pytest.mark.parametrize("corpus", [pairs_of_documents, rare_signal_in_common_noise])
def test_logistic_regression_uses_every_term(spark, corpus):
    docs = tokenize(create_texts_df(spark, corpus()), "doc_id", "label")
    assert accuracy(LogisticModel.fit(docs).predict(docs).collect()) == 1


def fit_dense_reference(rows, max_iterations, tolerance):
    """Run the same gradient descent on a dense matrix and return the weights by term and the iteration count."""
    docs = [set((text or "").split()) for *_, text in rows]
    labels = sorted({label for _, label, _ in rows})
    vocab = sorted(set().union(*docs))
    x = np.array(
        [
            [
                logistic._INTERCEPT_VALUE,
                *((t in doc) / (len(doc) or 1) ** 0.5 for t in vocab),
            ]
            for doc in docs
        ]
    )
    y = np.array([[label == candidate for candidate in labels] for _, label, _ in rows])
    weights = np.zeros((x.shape[1], len(labels)))
    step = 0
    losses = []
    while len(losses) < max_iterations and (
        len(losses) < 2 or abs(losses[-2] - losses[-1]) > tolerance * losses[0]
    ):
        scores = np.log(y.mean(axis=0)) + x @ weights
        p = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        losses.append(-np.log(p[y]).mean())
        gradient = x.T @ (y - p) - logistic._PENALTY * weights
        step = logistic._MOMENTUM * step + gradient / (
            (x > 0).T @ (p * (1 - p)) + logistic._DAMPING
        )
        weights = weights + step
    return dict(zip([logistic.INTERCEPT_TERM, *vocab], weights.tolist())), len(losses)


@pytest.mark.parametrize(
    ("max_iterations", "tolerance", "budget"),
    [(3, 0, 500), (50, 0.08, 1 << 20)],
    ids=["with a tail", "until settled"],
)
def test_logistic_regression_matches_dense_reference(
    spark, configure, max_iterations, tolerance, budget
):
    configure(BROADCAST_BYTES_SETTING, budget)
    rng = np.random.default_rng(0)
    rows = [
        (
            i,
            "abc"[i % 3],
            " ".join(f"t{t}" for t in rng.integers(6, size=i % 7) + i % 3 * 3),
        )
        for i in range(40)
    ]
    rows.append((40, "a", None))
    expected, n_iterations = fit_dense_reference(rows, max_iterations, tolerance)
    model = LogisticModel.fit(
        tokenize(create_texts_df(spark, rows), "doc_id", "label"),
        max_iterations,
        tolerance,
    )
    actual = [(row.term, *row.weights) for row in model.coefficients.collect()]
    assert_rows(actual, [(term, *weights) for term, weights in expected.items()])
    assert (n_iterations < max_iterations) == (tolerance > 0)


def test_learned_intercepts_classify_empty_documents(spark):
    rows = [(i, "worded", "x") for i in range(52)] + [
        (i, "blank", "") for i in range(52, 100)
    ]
    docs = tokenize(create_texts_df(spark, rows), "doc_id", "label")
    assert accuracy(LogisticModel.fit(docs).predict(docs).collect()) == 1


@pytest.mark.parametrize(
    "cache",
    [cached_documents, lambda texts: cached_term_sets(tokenize(texts, "doc_id"))],
)
def test_cached_documents_join_scores_without_shuffle(
    spark, awkward_dir, configure, cache
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    dataset = Dataset(spark, awkward_dir)
    scorer = LogisticModel.fit(
        dataset.labelled_docs("train_docs"), max_iterations=1
    ).scorer()
    with cache(dataset.table("test_docs")) as docs, measured(spark) as metrics:
        n_scored = len(docs.join(scorer.score(docs), "doc_id").collect())
    assert (n_scored, metrics.rows_shuffled) == (dataset.table("test_docs").count(), 0)
    assert not docs.storageLevel.useDisk


def test_cached_documents_deduplicates_before_shuffle(spark):
    texts = spark.range(30_000, numPartitions=3).select(
        F.least("id", F.lit(999)).alias("doc_id")
    )
    with measured(spark) as metrics, cached_documents(
        texts.withColumn("text", F.lit("x y"))
    ) as docs:
        assert_rows(docs, [(doc_id, ["x", "y"]) for doc_id in range(1000)])
    assert metrics.rows_shuffled < 1100


def test_logistic_regression_accuracy_is_comparable_to_naive_bayes(spark, sample_dir):
    rows = variants.logistic_baseline(spark, sample_dir).collect()
    naive_bayes_rows = select(classification_sql.PREDICT, sample_dir)
    assert_rows([row[:2] for row in rows], [row[:2] for row in naive_bayes_rows])
    assert accuracy(rows) >= accuracy(naive_bayes_rows) - 0.05


def test_logistic_regression_predicts_all_documents_consistently(spark, awkward_dir):
    rows = variants.logistic_baseline(spark, awkward_dir).collect()
    labels = term_counts_by_class(awkward_dir).keys()
    texts = dict(select("SELECT doc_id, text FROM test_docs", awkward_dir))
    assert len(rows) == len(texts)
    assert len(
        {(texts[row.doc_id], row.predicted, row.probability) for row in rows}
    ) == len(set(texts.values()))
    assert all(
        row.predicted in labels and 1 / len(labels) <= row.probability <= 1
        for row in rows
    )


def test_discovered_classes_align_with_reviewed_labels(spark, sample_dir):
    assignments = {
        row.doc_id: row.class_id
        for row in unlabelled.discover_classes(spark, sample_dir).collect()
    }
    assert assignments.keys() == {
        doc_id for (doc_id,) in select("SELECT doc_id FROM incoming_docs", sample_dir)
    }
    labels_by_class = defaultdict(Counter)
    for doc_id, label in select(f"SELECT * FROM {sql_parts.REVIEWED}", sample_dir):
        if doc_id in assignments:
            labels_by_class[assignments[doc_id]][label] += 1
    purity = sum(max(c.values()) for c in labels_by_class.values()) / sum(
        c.total() for c in labels_by_class.values()
    )
    # Random assignment gives a purity of about 0.25 on this dataset.
    assert purity > 0.5


@pytest.mark.parametrize("n", [60, 6000])
def test_discovery_separates_two_distinct_topics(spark, n):
    topics = [["goal", "match", "team", "coach"], ["bank", "loan", "rate", "bond"]]
    rng = np.random.default_rng(0)
    rows = [
        (i, None, " ".join(["the", *rng.choice(topics[i % 2], 3, replace=False)]))
        for i in range(n)
    ]
    docs = tokenize(create_texts_df(spark, [*rows, (n, None, None)]), "doc_id")
    assignments = discovery.discover_classes(
        docs, n_classes=2, n_iterations=6, n_terms=4
    ).collect()
    assert len(assignments) == n + 1
    assert all(
        set(row.typical_terms.split()) == set(topics[row.doc_id % 2])
        for row in assignments
        if row.doc_id < n
    )


def test_discovery_is_unchanged_when_broadcast_budget_is_exceeded(
    spark, awkward_dir, configure
):
    docs = Dataset(spark, awkward_dir).docs("test_docs")
    expected = (
        discovery.discover_classes(docs, n_classes=3, n_iterations=1, n_terms=1)
        .drop("typical_terms")
        .collect()
    )
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert_rows(
        discovery.discover_classes(docs, 3, 1, 1).drop("typical_terms"), expected
    )
