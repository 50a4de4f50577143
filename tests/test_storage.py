import pytest

from termtally import joins
from termtally.errors import StorageError
from termtally.sources import models
from termtally.sources.batches import BatchTable, Snapshots, upsert
from termtally.sources.models import ModelStore
from tests.support import assert_rows, create_df, write_files

SCHEMA = "label string, term string, n bigint"

# Simulated partial output from a writer that was killed mid-write.
PARTIAL_WRITE_FILES = {"part-0.parquet": "torn"}


@pytest.fixture
def rows(spark):
    return lambda **counts: create_df(
        spark, SCHEMA, [("a", term, n) for term, n in counts.items()]
    )


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def test_counts_are_summed_and_zero_totals_dropped(store, rows):
    assert_rows(store.read(), [])
    store.add("first", rows(x=1, y=2))
    store.add("a name/with: anything", rows(x=-1, y=1, z=5))
    assert_rows(store.load(), rows(y=3, z=5))
    assert store.batches() == ["first", "a name/with: anything"]


def test_add_is_idempotent_per_batch_name(store, rows):
    for batch_name, n in [("first", 1), ("second", 1), ("first", 100)]:
        store.add(batch_name, rows(x=n))
    assert_rows(store.load(), rows(x=2))


def test_partial_write_is_ignored_and_overwritten(store, tmp_path, rows):
    store.add("first", rows(x=1))
    write_files(tmp_path / "00000002-00000002", PARTIAL_WRITE_FILES)
    assert_rows(store.load(), rows(x=1))
    store.add("second", rows(y=1))
    assert_rows(store.load(), rows(x=1, y=1))


def test_compaction_limits_directories_read(store, rows, monkeypatch):
    monkeypatch.setattr(models, "_STEPS_PER_SUM", 2)
    for i in range(1, 10):
        store.add(str(i), rows(x=i))
        assert_rows(store.load(), rows(x=sum(range(i + 1))))
    assert len({file.split("/")[-3] for file in store.load().inputFiles()}) == 2


def test_save_supersedes_previous_batches(store, rows, monkeypatch):
    monkeypatch.setattr(models, "_STEPS_PER_SUM", 2)
    store.add("batch", rows(x=1))
    previous_df = store.load()
    store.save(rows(y=10))
    store.add("batch", rows(y=1))
    store.add("another", rows(y=1))
    assert_rows(store.load(), rows(y=12))
    assert_rows(previous_df, rows(x=1))


def test_load_raises_on_empty_dir(store):
    with pytest.raises(StorageError, match="no model"):
        store.load()


def test_batches_are_written_idempotently_as_parquet_partitions(spark, tmp_path, rows):
    writer, reader = (
        BatchTable(spark, str(tmp_path / "table"), SCHEMA) for _ in range(2)
    )
    assert_rows(reader.read(), [])
    writer.add(0, rows(x=1))
    assert_rows(writer.add(0, rows(x=100)), rows(x=1))
    write_files(tmp_path / "table/batch=1", PARTIAL_WRITE_FILES)
    assert_rows(reader.read(), [("a", "x", 1, 0)])
    writer.add(writer.n_batches(), rows(y=2))
    assert_rows(reader.read(), [("a", "x", 1, 0), ("a", "y", 2, 1)])
    assert_rows(spark.read.parquet(reader.path), reader.read())


def test_upsert_creates_new_snapshot_and_preserves_previous(spark, tmp_path, rows):
    snapshots = Snapshots(spark, str(tmp_path), SCHEMA)
    snapshots.add("first", upsert(snapshots.newest(), rows(x=1, y=1), "term"))
    write_files(tmp_path / "000001-stopped", PARTIAL_WRITE_FILES)
    for n in (2, 100):
        snapshots.add(
            "a name/with: anything", upsert(snapshots.newest(), rows(y=n, z=n), "term")
        )
    before_df, after_df = snapshots.around("a name/with: anything")
    assert_rows(before_df, rows(x=1, y=1))
    assert_rows(after_df, rows(x=1, y=2, z=2))
    assert snapshots.names() == ["first", "a name/with: anything"]


@pytest.mark.parametrize(("broadcast_bytes", "listed_keys"), [(0, 1), (1 << 20, 1000)])
def test_wide_lookup_skips_files_without_matching_keys(
    spark, tmp_path, rows, monkeypatch, broadcast_bytes, listed_keys
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed_keys)
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.add(0, rows(y=1))
    table.add(1, rows(x=1, z=1))
    keys_df = create_df(spark, "term string", [("x",), ("x",), ("z",), ("absent",)])
    matched_df = joins.KeyMatcher(keys_df).matching_wide(spark.read.parquet(table.path))
    for file in tmp_path.glob("batch=0/part-*"):
        file.write_text("damaged for the test, so that opening it would fail")
    assert_rows(matched_df.select("term", "n"), [("x", 1), ("z", 1)])
