"""Streaming jobs must give exact results when input is shuffled across batches and the job fails and restarts."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termtally import CountModel, scorer_for, tokenize
from termtally.errors import StorageError
from termtally.operators.history import model_as_of
from termtally.plans.maintenance import history_table, refresh_history
from termtally.plans.table_jobs import load_model
from termtally.queries import streams_sql, updates_sql
from termtally.queries.dataset import Dataset
from termtally.sources import schemas
from termtally.sources.batches import BatchTable
from termtally.sources.filesystem import Location
from termtally.sources.models import ModelStore, with_kind
from termtally.sources.tables import FILES_PER_BATCH_SETTING
from termtally.sources.text_files import stream_run_lines
from termtally.streaming import lines
from termtally.streaming.feed import (
    ClassVolume,
    DailyModelClassifier,
    FeedClassifier,
    ReviewAccuracy,
)
from termtally.streaming.lines import LineClassifier
from termtally.streaming.metrics import RunningMetrics
from termtally.streaming.revisions import FACT_FIELDS, compute_revisions
from termtally.streaming.training import ChangeApplier, FileTrainer
from tests.awkward_tables import generate_edge_case_tables, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    instant,
    measured,
    create_df,
    create_texts_df,
    write_files,
)

N_INPUT_BATCHES = 3


def stored_history(data, folder):
    return refresh_history(
        data.model().counts,
        data.table("train_docs"),
        data.table("train_changes"),
        folder,
    )


def daily_classifier(spark, data, folder):
    return DailyModelClassifier(stored_history(data, f"{folder}/history"), folder)


def change_follower(spark, data, folder):
    applier = ChangeApplier(spark, folder)
    applier.training_set.initialize(data.table("train_docs"))
    return applier


def file_trainer(spark, data, folder):
    return FileTrainer(spark, folder, "train")


def running_metrics(spark, data, folder):
    return RunningMetrics(spark, folder)


def with_model(job_class):
    return lambda spark, data, folder: job_class(data.model(), folder)


JOBS = {
    "classify": (
        with_model(FeedClassifier),
        ["incoming_docs"],
        streams_sql.STREAM_CLASSIFY,
    ),
    "daily model": (
        daily_classifier,
        ["incoming_docs"],
        streams_sql.STREAM_CLASSIFY_DAILY_MODEL,
    ),
    "volume": (
        with_model(ClassVolume),
        ["incoming_docs"],
        streams_sql.STREAM_CLASS_VOLUME,
    ),
    "accuracy": (
        with_model(ReviewAccuracy),
        ["incoming_docs", "label_reviews"],
        streams_sql.STREAM_REVIEW_ACCURACY,
    ),
    "lines": (
        with_model(LineClassifier),
        ["shipped_lines"],
        streams_sql.STREAM_ASSEMBLE_AND_CLASSIFY,
    ),
    "train": (file_trainer, ["corpus_files"], streams_sql.STREAM_TRAIN_COUNTS),
    "changes": (change_follower, ["train_changes"], updates_sql.APPLY_TRAINING_CHANGES),
    "metrics": (
        running_metrics,
        ["prediction_lines"],
        streams_sql.STREAM_CLASS_METRICS,
    ),
}


def write_input_batch(input_dir, table_names, batch_index):
    for name in table_names:
        columns, rows = generate_edge_case_tables(seed=1)[name]
        write_table(
            input_dir / f"{name}.parquet/{batch_index}.parquet",
            columns,
            rows[batch_index::N_INPUT_BATCHES],
        )


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_across_batches_and_restarts(
    spark, tmp_path, awkward_dir, configure, monkeypatch, name
):
    make_job, sources, expected_sql = JOBS[name]
    configure(FILES_PER_BATCH_SETTING, 1)
    input_dir = tmp_path / "inbox"
    job = make_job(spark, Dataset(spark, awkward_dir), str(tmp_path / "job"))

    def read_stream():
        streams = [Dataset(spark, str(input_dir)).stream(source) for source in sources]
        return ReviewAccuracy.events(*streams) if len(streams) > 1 else streams[0]

    def fail_after_batch(original_add, failing_batch):
        def add_and_fail(table, batch, rows):
            result = original_add(table, batch, rows)
            if batch == failing_batch:
                raise OSError("stopped after the batch's first table")
            return result

        return add_and_fail

    write_input_batch(input_dir, sources, 0)
    write_input_batch(input_dir, sources, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "add", fail_after_batch(BatchTable.add, 1))
        patch.setattr(ModelStore, "add", fail_after_batch(ModelStore.add, "stream-1"))
        job.catch_up(read_stream())

    write_input_batch(input_dir, sources, 2)
    restarted_job = make_job(spark, Dataset(spark, awkward_dir), job.folder)
    assert_matches_sql(restarted_job.catch_up(read_stream()), expected_sql, awkward_dir)


def test_failure_during_batch_commit_does_not_double_count(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def fail_on_success_marker(file, path, original_move=Location.move_to):
        if path.endswith("_SUCCESS"):
            raise OSError("stopped")
        original_move(file, path)

    monkeypatch.setattr(lines, "_SLOTS_PER_STATE_ROW", 5)
    data = Dataset(spark, awkward_dir)
    job = LineClassifier(data.model(), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Location, "move_to", fail_on_success_marker)
        job.follow(data.stream("shipped_lines"), "50 milliseconds")
    moved_files = set(tmp_path.glob("condensed/*/part-*"))
    assert moved_files and not spark.streams.active
    result = job.catch_up(data.stream("shipped_lines"))
    assert set(tmp_path.glob("condensed/*/part-*")) == moved_files
    assert_matches_sql(result, streams_sql.STREAM_ASSEMBLE_AND_CLASSIFY, awkward_dir)


def write_temp_offsets(checkpoint_dir):
    # Simulate the temp file left by a query that is interrupted while writing its first offsets.
    write_files(checkpoint_dir, {"offsets/.0.unfinished.tmp": "v1"})


def test_failure_before_first_batch_does_not_block_restart(
    spark, tmp_path, awkward_dir
):
    input_dir = tmp_path / "inbox"
    folder = tmp_path / "job"
    job = LineClassifier(Dataset(spark, awkward_dir).model(), str(folder))
    for name in ("_checkpoint", "_state", "_state-1"):
        write_temp_offsets(folder / name)
    for batch_index in range(N_INPUT_BATCHES):
        write_input_batch(input_dir, ["shipped_lines"], batch_index)
        result = job.catch_up(Dataset(spark, str(input_dir)).stream("shipped_lines"))
    assert job.updates.n_batches() == N_INPUT_BATCHES
    assert_matches_sql(result, streams_sql.STREAM_ASSEMBLE_AND_CLASSIFY, awkward_dir)


def test_rejects_checkpoint_with_commits_but_no_offsets(spark, tmp_path, awkward_dir):
    job = RunningMetrics(spark, str(tmp_path))
    write_temp_offsets(tmp_path / "_checkpoint")
    write_files(tmp_path / "_checkpoint", {"commits/0": "v1"})
    with pytest.raises(StreamingQueryException, match="CHECKPOINT_LOCATION_NOT_EMPTY"):
        job.catch_up(Dataset(spark, awkward_dir).stream("prediction_lines"))


def test_streamed_changes_update_corpus_unless_batch_changes_are_newer(spark, tmp_path):
    def make_change(doc_id, day, label=None, text=None):
        return (
            10 * day + doc_id,
            doc_id,
            label is None,
            label,
            text,
            instant(f"2025-01-0{day}"),
        )

    job = ChangeApplier(spark, str(tmp_path / "set"))
    job.training_set.initialize(
        create_texts_df(spark, [(1, "a", "x"), (2, "a", "y"), (3, "b", "z")])
    )
    job.training_set.apply(
        create_df(spark, schemas.CHANGES, [make_change(3, 5, "b", "new")]), "by hand"
    )
    first_batch = [
        make_change(1, 1),
        make_change(3, 2, "c", "old"),
        make_change(4, 2, "c", "v"),
    ]
    for batch_index, changes in enumerate(
        [first_batch, [make_change(3, 3), make_change(4, 3, "a", "w")]]
    ):
        columns = generate_edge_case_tables(seed=1)["train_changes"][0]
        write_table(
            tmp_path / f"train_changes.parquet/{batch_index}.parquet", columns, changes
        )
        job.catch_up(Dataset(spark, str(tmp_path)).stream("train_changes"))
    expected = [(2, "a", "y"), (3, "b", "new"), (4, "a", "w")]
    assert_rows(job.training_set.documents(), expected)
    assert_rows(
        job.training_set.model.load(),
        CountModel.fit(create_texts_df(spark, expected)).counts,
    )
    with pytest.raises(StorageError, match="must go through it"):
        job.training_set.apply(create_df(spark, schemas.CHANGES, []), "too late")


def test_newer_fact_retracts_previous_and_null_sorts_oldest(spark, tmp_path):
    schema = f"{FACT_FIELDS}, text string"
    large_id = (1 << 62) + 1
    batches = []
    first = (large_id, "a", None, None, None)
    newer = (large_id, "a", -7, 0, "new")
    adjacent = (large_id + 1, "a", 5, large_id, "neighbour")
    for facts in (
        [first, adjacent],
        [newer, first, adjacent, (large_id + 1, "a", 5, large_id - 1, "older")],
    ):
        create_df(spark, schema, facts).write.mode("append").parquet(
            str(tmp_path / "facts")
        )
        stream = compute_revisions(
            spark.readStream.schema(schema).parquet(str(tmp_path / "facts"))
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda df, _: batches.append(df.collect())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
    assert_rows(batches[0], [(*first, 1), (*adjacent, 1)])
    assert_rows(batches[1], [(*first, -1), (*newer, 1)])


def keyed_rows(source, keys):
    timestamp = instant("2025-01-02")
    return {
        "incoming_docs": [(key, "x", timestamp, timestamp) for key in keys],
        "label_reviews": [(key, key, "a", timestamp) for key in keys],
        "shipped_lines": [(f"a/{key:06d}", 0, "x") for key in keys],
        "train_changes": [(key, key, False, "a", "x", timestamp) for key in keys],
    }[source]


@pytest.mark.parametrize(
    "name", ["classify", "daily model", "volume", "accuracy", "lines", "changes"]
)
def test_rows_read_with_late_duplicates_do_not_grow_with_history(
    spark, tmp_path, awkward_dir, name
):
    make_job, sources, _ = JOBS[name]
    job = make_job(spark, Dataset(spark, awkward_dir), str(tmp_path / "job"))
    rows_read = []
    n_keys = 0
    for batch_index, n_new in enumerate([4000, 5000, 40_000, 5000]):
        keys = [*range(n_keys, n_keys + n_new), 0, n_keys // 2]
        n_keys = n_keys + n_new
        for source in sources:
            columns = generate_edge_case_tables(seed=1)[source][0]
            write_table(
                tmp_path / f"{source}.parquet/{batch_index}.parquet",
                columns,
                keyed_rows(source, keys),
            )
        streams = [Dataset(spark, str(tmp_path)).stream(source) for source in sources]
        with measured(spark) as metrics:
            job.catch_up(
                ReviewAccuracy.events(*streams) if len(streams) > 1 else streams[0]
            )
        rows_read.append(metrics.rows_read)
    assert rows_read[2] >= 40_000
    assert 5000 <= rows_read[3] <= rows_read[1]


def test_model_is_readable_while_training_stream_is_active(spark, tmp_path):
    write_table(
        tmp_path / "corpus_files.parquet/0.parquet",
        "path content",
        [("train/a/1", b"x\n")],
    )
    folder = str(tmp_path / "model")
    stream = Dataset(spark, str(tmp_path)).stream("corpus_files")
    (query,) = FileTrainer(spark, folder, "train").start(stream, "100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(
            load_model(spark, folder).validate(strict=True).counts,
            [("a", None, 1), ("a", "x", 1)],
        )
    finally:
        query.stop()


def test_text_file_stream_quarantines_invalid_lines_from_every_batch(spark, tmp_path):
    job = RunningMetrics(spark, str(tmp_path / "job"))
    for file_name in "01":
        folder = write_files(
            tmp_path / "my runs", {f"first run/{file_name}": "a\td\ta\ncut\n"}
        )
        metrics = job.catch_up(stream_run_lines(spark, folder))
    assert_rows(metrics, [("first run", "a", 2, 0, 0, 1.0, 1.0, 1.0)])
    assert_rows(
        spark.read.parquet(f"{job.folder}/_rejected/*"),
        [("first run", "0", "cut"), ("first run", "1", "cut")],
    )


def test_rejects_resuming_with_different_model(spark, tmp_path):
    LineClassifier(
        CountModel.fit(create_texts_df(spark, [(1, "a", "x")])), str(tmp_path)
    )
    with pytest.raises(StorageError, match="another model"):
        LineClassifier(
            CountModel.fit(create_texts_df(spark, [(1, "a", "x y")])), str(tmp_path)
        )


def test_missing_history_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="no model history"):
        DailyModelClassifier(
            history_table(spark, str(tmp_path / "mistyped")), str(tmp_path)
        )


def test_history_contains_initial_and_latest_models(spark, tmp_path, awkward_dir):
    data = Dataset(spark, awkward_dir)
    history = stored_history(data, str(tmp_path)).read()
    assert_rows(
        model_as_of(history, datetime.date(2024, 12, 31)).counts, data.model().counts
    )
    latest_model = model_as_of(history, datetime.date(2030, 1, 1))
    assert_matches_sql(
        with_kind(latest_model.counts), updates_sql.APPLY_TRAINING_CHANGES, awkward_dir
    )


def test_history_refresh_appends_only_new_dates(spark, tmp_path, awkward_dir):
    data = Dataset(spark, awkward_dir)
    early_changes = data.table("train_changes").filter(
        F.col("changed_at") < instant("2025-01-03")
    )
    refresh_history(
        data.model().counts,
        data.table("train_docs"),
        early_changes,
        f"{tmp_path}/history",
    )
    history = stored_history(data, f"{tmp_path}/history")
    assert min(row.since for row in history.rows_of(1).collect()) == datetime.date(
        2025, 1, 4
    )
    predictions = DailyModelClassifier(history, f"{tmp_path}/job").catch_up(
        data.stream("incoming_docs")
    )
    assert_matches_sql(
        predictions, streams_sql.STREAM_CLASSIFY_DAILY_MODEL, awkward_dir
    )


def test_batch_of_recent_documents_avoids_full_history_scan(spark, tmp_path):
    def noon(day):
        return instant("2025-01-01T12:00") + datetime.timedelta(day)

    def refresh(n_days):
        change_rows = [
            (day, 1, False, "a", " ".join(terms * (day + 1)), noon(day))
            for day in range(n_days)
        ]
        changes = create_df(spark, schemas.CHANGES, change_rows)
        return refresh_history(
            CountModel.fit(corpus).counts, corpus, changes, str(tmp_path / "history")
        )

    def measure_rows_read(*days):
        feed = create_df(
            spark,
            "doc_id bigint, text string, received_at timestamp",
            [(d, "t1", noon(d)) for d in days],
        )
        with measured(spark) as metrics:
            actual = job.condense(feed).drop("model_date").collect()
        docs = tokenize(feed, "doc_id")
        scorers = {
            day: scorer_for(model_as_of(history.read(), noon(day).date()))
            for day in days
        }
        assert_rows(
            actual,
            [
                scorer.predict(docs.filter(docs.doc_id == d)).first()
                for d, scorer in scorers.items()
            ],
        )
        return metrics.rows_read

    terms = [f"t{i}" for i in range(50)]
    corpus = create_texts_df(
        spark, [(1, "a", "x"), (2, "a", "t1 t1"), (3, "b", "y " * 500)]
    )
    history = refresh(100)
    job = DailyModelClassifier(history, str(tmp_path / "job"), recent_days=3)
    initial_reads, recent_reads, late_reads = (
        measure_rows_read(*days) for days in [(100,), (97, 100), (96,)]
    )
    assert 10 * recent_reads < history.read().count() <= min(initial_reads, late_reads)
    refresh(101)
    measure_rows_read(101)
