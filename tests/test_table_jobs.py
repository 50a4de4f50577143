import pytest

from termtally import CountModel, ModelStore, tokenize
from termtally.errors import InvalidInputError, StorageError
from termtally.plans import maintenance
from termtally.plans.table_jobs import classify_job, load_model, train_job
from termtally.plans.training_set import TrainingSet
from termtally.sources import schemas
from termtally.sources.quarantine import rejected_path
from tests import worked_example as example
from tests.support import assert_rows, instant, create_df, create_texts_df


def change(change_id, doc_id, day, label=None, text=None, deleted=False):
    return change_id, doc_id, deleted, label, text, instant(f"2025-01-{day:02d}")


def test_train_and_classify_support_custom_column_names(spark, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "predictions")
    train_df = create_texts_df(
        spark, [*example.as_rows(example.TRAIN), (9, None, "Osaka")]
    ).toDF("key", "topic", "body")
    train_job(train_df, model_path, label_column="topic", text_column="body")
    assert_rows(
        spark.read.parquet(rejected_path(model_path, "unlabelled_rows")),
        [(9, None, "Osaka")],
    )

    # The id column has a name that the library also uses internally.
    rows = [(path.split("/")[1], text) for path, text in example.TEST.items()]
    test_df = create_df(spark, "term string, body string", rows)
    for _ in range(2):
        classify_job(
            model_path, test_df, output_path, id_column="term", text_column="body"
        )
    assert_rows(
        spark.read.parquet(output_path), [row[1:] for row in example.PREDICTIONS]
    )


def test_distinct_texts_with_same_id_are_classified_separately(spark, tmp_path):
    train_job(
        create_texts_df(spark, [(1, "a", "x"), (2, "b", "y")]), str(tmp_path / "model")
    )
    texts = create_texts_df(spark, [(1, None, "x"), (1, None, "x"), (1, None, "y")])
    predictions = classify_job(
        str(tmp_path / "model"), texts, str(tmp_path / "predictions")
    )
    assert_rows(predictions.select("doc_id", "predicted"), [(1, "a"), (1, "b")])
    with pytest.raises(StorageError, match="is an input"):
        classify_job(
            str(tmp_path / "model"),
            predictions,
            str(tmp_path / "predictions"),
            text_column="predicted",
        )
    assert predictions.count() == 2


@pytest.mark.parametrize(
    ("schema", "rows", "message"),
    [
        ("label string, body string", [], "'text' is missing"),
        ("label int, text string", [], "'label' must be string"),
        ("label string, text string", [], "training set is empty"),
        ("label string, text string", [("b", "y"), (None, "y")], "unlabelled rows"),
        ("label string, text string", [("b", "y"), ("mute", "")], "'mute'"),
    ],
)
def test_invalid_training_set_leaves_saved_model_unchanged(
    spark, tmp_path, schema, rows, message
):
    ModelStore(spark, str(tmp_path)).save(
        create_df(spark, "label string, term string, n bigint", [("a", None, 1)])
    )
    with pytest.raises(InvalidInputError, match=message):
        train_job(create_df(spark, schema, rows), str(tmp_path), strict=True)
    assert_rows(load_model(spark, str(tmp_path)).counts, [("a", None, 1)])


def test_training_overwrites_and_merge_is_idempotent(spark, tmp_path, caplog):
    train_job(create_texts_df(spark, [(1, "old", "o")]), str(tmp_path))
    train_job(create_texts_df(spark, [(1, "a", "x")]), str(tmp_path))
    for _ in range(2):
        maintenance.merge_corpus(
            create_texts_df(spark, [(1, "a", "x y"), (2, "b", None)]),
            str(tmp_path),
            "january",
        )
    assert_rows(
        load_model(spark, str(tmp_path)).counts,
        [("a", None, 2), ("a", "x", 2), ("a", "y", 1), ("b", None, 1)],
    )
    assert caplog.text.count("skipped the batch 'january'") == 1


def test_stale_and_duplicate_changes_are_ignored(spark, tmp_path):
    training_set = TrainingSet(spark, str(tmp_path))
    training_set.initialize(
        create_texts_df(spark, [(1, "a", "x"), (2, "a", "y"), (3, "b", "z")])
    )
    first = [
        change(1, 1, 5, deleted=True),
        change(2, 3, 5, "a", "z z"),
        change(3, 7, 5, deleted=True),
    ]
    late = [
        change(4, 1, 4, "a", "w"),
        change(0, 3, 5, "c", "w"),
        change(5, 7, 1, "c", "w"),
        change(6, 8, 1, None, "w"),
    ]
    for batch_id, changes in [
        ("first", first),
        ("first", first),
        ("again", first),
        ("late", late),
    ]:
        training_set.apply(create_df(spark, schemas.CHANGES, changes), batch_id)
    assert_rows(
        training_set.documents(), [(2, "a", "y"), (3, "a", "z z"), (8, None, "w")]
    )
    assert_rows(
        training_set.model.load(), [("a", None, 2), ("a", "y", 1), ("a", "z", 2)]
    )


def test_model_recovers_after_failure_between_commits(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    training_set = TrainingSet(spark, str(tmp_path))
    training_set.initialize(create_texts_df(spark, [(1, "a", "x")]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ModelStore, "add", fail_commit)
        training_set.apply(
            create_df(spark, schemas.CHANGES, [change(1, 1, 1, "b", "y")]), "first"
        )
    assert_rows(training_set.model.load(), [("a", None, 1), ("a", "x", 1)])
    training_set.apply(
        create_df(spark, schemas.CHANGES, [change(2, 1, 2, "c", "z")]), "second"
    )
    assert_rows(training_set.model.load(), [("c", None, 1), ("c", "z", 1)])


def test_refresh_predictions_is_idempotent(spark, tmp_path):
    docs = tokenize(create_texts_df(spark, [(1, None, "x"), (2, None, "y")]), "doc_id")
    old_model = CountModel.fit(create_texts_df(spark, [(1, "a", "x"), (2, "b", "y")]))
    new_model = CountModel.fit(create_texts_df(spark, [(1, "a", "x"), (2, "c", "y")]))
    assert_rows(
        maintenance.refresh_predictions(old_model, docs, str(tmp_path), "old"), []
    )
    for _ in range(2):
        changed_df = maintenance.refresh_predictions(
            new_model, docs, str(tmp_path), "new"
        )
        assert_rows(
            changed_df.select("doc_id", "old_predicted", "new_predicted"),
            [(2, "b", "c")],
        )


def test_reviews_of_unknown_documents_or_classes_are_quarantined(spark, tmp_path):
    early = instant("2025-01-01")
    late = instant("2025-01-02")
    feed = create_df(
        spark,
        schemas.FEED,
        [(1, "y", None, early), (1, "y", None, early), (2, "z", None, early)],
    )
    reviews = [
        (1, 1, "a", early),
        (2, 1, None, late),
        (3, 2, "a", early),
        (4, 2, "stranger", late),
        (5, 3, "a", late),
    ]
    reviews += [
        (0, 1, "stranger", early),
        (6, 3, "a", early),
        (6, 3, "a", early),
        (7, 3, None, early),
    ]
    model = CountModel.fit(create_texts_df(spark, [(1, "a", "x")]))
    retrained = maintenance.retrain_with_reviews(
        model, feed, create_df(spark, schemas.REVIEWS, reviews), str(tmp_path)
    )
    assert_rows(retrained.counts, [("a", None, 2), ("a", "x", 1), ("a", "y", 1)])
    rejected_df = spark.read.parquet(rejected_path(str(tmp_path), "unusable_reviews"))
    expected_reasons = dict.fromkeys((0, 4), "unknown class") | dict.fromkeys(
        (5, 6, 7), "unknown document"
    )
    assert_rows(rejected_df.select("review_id", "problem"), expected_reasons.items())
