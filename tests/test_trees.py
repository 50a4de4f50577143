"""Tests for directory trees too large to list in one process and files too large to fit in one row."""

import gzip
import io
import math
import os
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from termtally.errors import StorageError
from termtally.operators.audits import audit_corpus
from termtally.operators.counting import class_doc_counts
from termtally.operators.documents import count_line_terms
from termtally.plans.staged_run import StagedRun
from termtally.plans.table_jobs import classify_files_job, train_job
from termtally.sources import stores
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import Location
from termtally.sources.local_files import PASSAGE_BYTES, read_line_chunks
from tests import worked_example as example
from tests.support import assert_rows, measured, create_texts_df, write_files

BOM = b"\xef\xbb\xbf"

# The invalid UTF-8 byte in latin.txt and the misleading extension of plain.bz2 are synthetic test data.
VISIBLE = {
    "a/1.txt": b"x\r\ny\rz",
    "a/empty": b"",
    "a/empty.gz": b"",
    "b/2.txt.gz": gzip.compress(BOM + b"g\n\n") + gzip.compress(b"h"),
    "b/nothing.gz": gzip.compress(b""),
    "b/bom": BOM,
    "b/latin.txt": b"caf\xe9\n",
    "b/plain.bz2": b"p\n",
    "k=v/{1,2} [*]+50%20.txt": b" q r\t\n",
    "中文/deep/3": "词".encode(),
    "top": b"t",
}
HIDDEN = {"a/_h": b"h", "a/.h": b"", "_staging/a/9": b"h"}


def decode_lines(path, raw):
    content = gzip.decompress(raw) if path.endswith(".gz") else raw
    return [
        line.decode(errors="replace") for line in content.removeprefix(BOM).splitlines()
    ]


@pytest.fixture
def store(tmp_path, configure):
    """Return a ViewFs URI for ``tmp_path`` that resolves only with the Spark session's configuration."""
    configure("fs.viewfs.impl.disable.cache", True)
    configure("fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri())
    return "viewfs://remote/data"


@pytest.fixture(params=["mounted", "stored"])
def place(request, tmp_path, store):
    return store if request.param == "stored" else str(tmp_path)


@pytest.fixture(params=[True, False], ids=["by folder", "by file"])
def by_folder(request, configure):
    """Toggle scanning ``store`` by directory. On ViewFs, directory scans require ignoring data locality."""
    configure(stores.IGNORE_LOCALITY_SETTING, request.param)
    return request.param


@pytest.mark.usefixtures("by_folder")
@pytest.mark.parametrize("files_per_piece", [4, 100])
def test_store_keeps_empty_files_and_reports_hidden_files(
    spark, tmp_path, store, configure, files_per_piece
):
    configure(stores.FILES_PER_CHUNK_SETTING, files_per_piece)
    write_files(tmp_path / "my [tree]", VISIBLE | HIDDEN)
    corpus = Corpus.from_tree(spark, f"{store}/my [tree]", with_root=False)
    assert_rows(corpus.hidden_paths, [(path,) for path in HIDDEN])
    assert_rows(
        corpus.names(), [(path, *[None, *path.split("/")][-2:]) for path in VISIBLE]
    )
    assert_rows(corpus.files().select("path", "content"), VISIBLE.items())
    expected = [
        (path, line)
        for path, raw in VISIBLE.items()
        for line in decode_lines(path, raw)
    ]
    assert_rows(corpus.lines().select("path", "line"), expected)


def test_flat_store_directory_is_listed_and_read_in_chunks(
    spark, tmp_path, store, configure, monkeypatch
):
    configure(stores.FILES_PER_CHUNK_SETTING, 10)
    write_files(tmp_path, {f"a/{i}": "x\n" for i in range(25)})
    events, scan_sizes = [], []

    def spy_walk(location, original_walk=Location.walk):
        return (events.append("file") or file for file in original_walk(location))

    def spy_add_piece(tree, sizes, original_add=stores.StoredTree._add_piece):
        events.append("piece")
        original_add(tree, sizes)

    def spy_load(reader, paths, original_load=DataFrameReader.load, **options):
        scan_sizes.append(len(paths))
        return original_load(reader, paths, **options)

    monkeypatch.setattr(Location, "walk", spy_walk)
    monkeypatch.setattr(stores.StoredTree, "_add_piece", spy_add_piece)
    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    counts = count_line_terms(Corpus.from_tree(spark, store))
    assert_rows(counts, [("a", "x", 25)])
    assert events == 2 * (10 * ["file"] + ["piece"]) + 5 * ["file"] + ["piece"]
    assert sorted(scan_sizes) == [5, 10, 10]
    assert not any(file.startswith("viewfs") for file in counts.inputFiles())


@pytest.fixture
def named_to_readers(monkeypatch):
    """Record the paths passed to each ``DataFrameReader.load`` call during the test."""
    scans = []

    def spy_load(reader, paths, original_load=DataFrameReader.load, **options):
        scans.append(paths)
        return original_load(reader, paths, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    return scans


LISTINGS = st.sets(st.from_regex(r"((a|ab|b)/){0,3}[1-4]", fullmatch=True)).map(sorted)


@given(LISTINGS, st.integers(1, 9))
def test_chunks_respect_size_limit_and_keep_small_flat_directories_together(
    paths, max_files
):
    chunks = list(stores.chunk_listing(((path, 1) for path in paths), max_files))
    assert [path for chunk in chunks for path in chunk] == paths
    assert all(1 <= len(chunk) <= max_files for chunk in chunks)
    for folder in {path[:-1] for path in paths}:
        descendants = {path for path in paths if path.startswith(folder)}
        if len(descendants) <= max_files and all(
            path[:-1] == folder for path in descendants
        ):
            assert any(descendants <= chunk.keys() for chunk in chunks)


@given(LISTINGS, st.integers(0, 9), st.integers(0, 9))
def test_adjacent_paths_suffice_to_find_exact_covering_paths(paths, start, length):
    before = paths[:start]
    selected = paths[start : start + length]
    after = paths[start + length :]
    covering_paths = stores.find_covering_paths(selected, before[-1:] + after[:1])
    assert [
        path for path in paths for prefix in covering_paths if path.startswith(prefix)
    ] == selected
    assert covering_paths == stores.find_covering_paths(selected, before + after)


@pytest.mark.parametrize(
    ("files_per_piece", "expected"), [(100, {""}), (7, {"50%+ é/", "a/", "k=v/"})]
)
@pytest.mark.parametrize(
    ("ending", "pack"), [("", bytes), (".gz", gzip.compress)], ids=["plain", "packed"]
)
def test_scan_uses_directory_paths_instead_of_file_paths(
    spark,
    tmp_path,
    store,
    configure,
    named_to_readers,
    files_per_piece,
    expected,
    ending,
    pack,
):
    configure(stores.IGNORE_LOCALITY_SETTING, True)
    configure(stores.FILES_PER_CHUNK_SETTING, files_per_piece)
    files = {f"{i}{ending}": pack(b"%d" % i) for i in range(3)} | {
        "empty": b"",
        "_hidden": b"h",
    }
    folders = ["50%+ é", "a", "k=v"]
    write_files(
        tmp_path,
        {
            f"{folder}/{name}": content
            for folder in folders
            for name, content in files.items()
        },
    )
    lines = Corpus.from_tree(spark, store).lines().select("label", "line")
    assert_rows(lines, [(folder, line) for folder in folders for line in "012"])
    assert {
        path.removeprefix(f"{store}/") for paths in named_to_readers for path in paths
    } == expected


def test_viewfs_scan_uses_file_paths_unless_locality_is_ignored(
    spark, tmp_path, store, named_to_readers, by_folder
):
    write_files(tmp_path, {"a/1": "x", "a/2": "y"})
    Corpus.from_tree(spark, store).files()
    assert named_to_readers == [
        [f"{store}/"] if by_folder else [f"{store}/a/1", f"{store}/a/2"]
    ]


@pytest.mark.usefixtures("by_folder")
def test_store_reads_use_listing_snapshot(spark, tmp_path, store):
    listed_files = {
        "a/1": b"x",
        "a/2": b"y",
        "a/empty": b"",
        "b/3.gz": gzip.compress(b"z"),
        "b/empty": b"",
    }
    write_files(tmp_path, listed_files)
    corpus = Corpus.from_tree(spark, store, with_root=False)
    for late_file in ("empty", "new"):
        write_files(tmp_path, {f"a/{late_file}": "late", f"b/{late_file}": "late"})
        assert_rows(corpus.files().select("path", "content"), listed_files.items())
        assert_rows(corpus.lines().select("line"), [("x",), ("y",), ("z",)])
    for path in ("a/new", "b/new", "a/2"):
        (tmp_path / path).unlink()
    with pytest.raises(PySparkException, match="a/2"):
        corpus.files().collect()


@pytest.mark.usefixtures("by_folder")
def test_excludes_hidden_files_that_spark_would_read(spark, tmp_path, store):
    write_files(tmp_path, {"a/1": "x", "a/_k=v": "h", "_k=v/2": "h"})
    assert_rows(Corpus.from_tree(spark, store).lines().select("line"), [("x",)])


def test_empty_directory_yields_empty_corpus(spark, place):
    corpus = Corpus.from_tree(spark, place)
    assert [df.count() for df in (corpus.names(), corpus.files(), corpus.lines())] == [
        0,
        0,
        0,
    ]


def test_counting_opens_store_files_without_reading_them(spark, tmp_path, store):
    write_files(tmp_path, {"a/huge": "", "a/2": "x"})
    # Create a sparse file that uses no disk space but is far too large to read.
    os.truncate(tmp_path / "a/huge", 1 << 40)
    try:
        corpus = Corpus.from_tree(spark, store)
        assert_rows(class_doc_counts(corpus.names()), [("a", 2)])
    finally:
        os.truncate(tmp_path / "a/huge", 0)
    (tmp_path / "a/2").unlink()
    with pytest.raises(StorageError, match="a/2 cannot be opened"):
        corpus.names()
    with pytest.raises(PySparkException, match="a/2"):
        corpus.lines().collect()


@pytest.mark.usefixtures("by_folder")
def test_staged_run_on_store_reads_each_training_file_once(
    spark, tmp_path, store, configure
):
    configure(stores.FILES_PER_CHUNK_SETTING, 3)
    sizes = iter([400_000, 400_000, 400_000, 1_200_000])
    padded_files = {
        path: text.ljust(next(sizes))
        for path, text in example.as_files(example.TRAIN).items()
    }
    write_files(tmp_path / "train", padded_files)
    write_files(tmp_path / "test", example.as_files(example.TEST))
    run = StagedRun(spark, f"{store}/train", f"{store}/test", str(tmp_path / "out"))
    with measured(spark) as metrics:
        run.run(stop_after="term_counts")
    assert 2_400_000 <= metrics.bytes_read < 2_400_000 + 400_000
    run.run(resume=True)
    assert_rows(run.report(), example.REPORT)


@given(st.text("ab\r\n").map(str.encode), st.integers(1, 9), st.integers(1, 5))
def test_byte_ranges_cover_each_line_exactly_once(content, range_bytes, chunk_bytes):
    bounds = [*range(0, max(len(content), 1), range_bytes), None]
    chunks = [
        chunk
        for start, end in pairwise(bounds)
        for chunk in read_line_chunks(io.BytesIO(content), start, end, chunk_bytes)
    ]
    assert [
        line for chunk in chunks for line in chunk.splitlines(keepends=True)
    ] == content.splitlines(keepends=True)


def test_large_file_is_split_across_tasks_and_rows(spark, tmp_path, place, configure):
    configure("spark.sql.files.maxPartitionBytes", 200_001)
    endings = [b"\n", b"\r\n", b"\r", b"\n\n", BOM + b"\xff\n"]
    content = BOM + b"".join(
        f"{i % 50} {'é' * (i % 170)}".encode() + endings[i % 5] for i in range(15_000)
    )
    files = {"a/plain": content, "a/packed.gz": gzip.compress(content)}
    write_files(tmp_path, files)
    corpus = Corpus.from_tree(spark, place, with_root=False)
    chunks = corpus.passages().select(
        "path", F.spark_partition_id().alias("task"), F.octet_length("text").alias("n")
    )
    file_stats = {
        path: rest
        for path, *rest in chunks.groupBy("path")
        .agg(F.max("n"), F.collect_set("task"))
        .collect()
    }
    assert all(
        max_bytes < 1.1 * PASSAGE_BYTES < len(content) / 2
        for max_bytes, _ in file_stats.values()
    )
    assert len(file_stats["a/plain"][1]) > 4
    expected = [
        (path, line) for path, raw in files.items() for line in decode_lines(path, raw)
    ]
    assert_rows(corpus.lines().select("path", "line"), expected)


def test_split_file_is_classified_and_audited_as_one_document(
    spark, tmp_path, place, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300_000)
    write_files(
        tmp_path / "tree", {"a/large": ("x" + " " * 99 + "\n") * 12_000 + "\ny y"}
    )
    train_job(
        create_texts_df(spark, [(1, "first", "x"), (2, "second", "y")]),
        str(tmp_path / "model"),
    )
    corpus = Corpus.from_tree(spark, f"{place}/tree", with_root=False)
    predictions = classify_files_job(
        str(tmp_path / "model"), corpus, str(tmp_path / "predictions")
    )
    assert_rows(predictions, [("a/large", 12_002, "first", math.log(0.5**3))])
    issues = [
        ("a/large", "padded_line", 12_000),
        ("a/large", "blank_line", 1),
        ("a/large", "multiword_line", 1),
    ]
    assert_rows(audit_corpus(corpus, corpus), 2 * issues)
