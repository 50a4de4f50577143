import gzip
import hashlib
import math
import os

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from termtally.errors import InvalidInputError, StorageError
from termtally.operators.audits import audit_corpus
from termtally.operators.counting import class_doc_counts
from termtally.operators.documents import line_terms, prepare_documents
from termtally.plans.table_jobs import classify_files_job, ingest_job, train_job
from termtally.sources.corpus import Corpus, build_manifest
from termtally.sources.trees import MountedTree
from tests.support import assert_rows, create_df, create_texts_df, write_files

# latin.txt intentionally contains an invalid UTF-8 byte.
VISIBLE = {
    "a/1.txt": b"x\ny\n",
    "a/deep/2.txt": b"x\r\ny\rz",
    "a/empty.txt": b"",
    "b/blank.txt": b"\n\n",
    "b/4.txt.gz": gzip.compress(b"g\nh\n"),
    "b/bom.txt": b"\xef\xbb\xbfw\n",
    "b/latin.txt": b"caf\xe9\n",
    "c++/my doc.txt": b" p q\t\n\nr\n",
    "中文/3%20:[*].txt": "词\n".encode(),
    "other/a/1.txt": b"z\n",
}
HIDDEN = {"a/_h.txt": b"h\n", "a/.h": b"h\n", "_staging/a/9.txt": b"h\n"}


@pytest.fixture(params=["tree", "table"], scope="module")
def corpus(request, spark, tmp_path_factory):
    files = VISIBLE | HIDDEN
    if request.param == "tree":
        return Corpus.from_tree(
            spark, write_files(tmp_path_factory.mktemp("a b%20é") / "train", files)
        )
    rows = [(f"train/{path}", content) for path, content in files.items()] + [
        ("training/a/1.txt", b"elsewhere")
    ]
    return Corpus.from_table(
        create_df(spark, "path string, content binary", rows), "train"
    )


def test_file_contents_are_preserved(corpus):
    assert_rows(
        corpus.files(),
        [
            (f"train/{path}", *path.split("/")[-2:], raw)
            for path, raw in VISIBLE.items()
        ],
    )
    assert_rows(corpus.hidden_paths, [(f"train/{path}",) for path in HIDDEN])


def test_empty_files_count_as_documents(corpus):
    assert_rows(
        class_doc_counts(corpus.files()),
        [("a", 3), ("deep", 1), ("b", 4), ("c++", 1), ("中文", 1)],
    )


def test_lines_are_decoded_and_untrimmed(corpus):
    lines = corpus.lines().filter("label IN ('b', 'c++', 'deep')").select("line")
    expected = [
        "x",
        "y",
        "z",
        "",
        "",
        "g",
        "h",
        "w",
        "caf\N{REPLACEMENT CHARACTER}",
        " p q\t",
        "",
        "r",
    ]
    assert_rows(lines, [(line,) for line in expected])


def test_training_line_is_parsed_as_single_term(corpus):
    assert_rows(
        line_terms(corpus.texts()).filter("label = 'c++'").select("term"),
        [("p q",), ("r",)],
    )


def test_prepare_documents_keeps_blank_files_and_duplicate_filenames(corpus):
    prepared = prepare_documents(corpus.texts()).filter(
        "label IN ('a', 'c++') OR doc_name = 'blank.txt'"
    )
    assert_rows(
        prepared.select("path", "n_terms", "terms"),
        [
            ("train/a/1.txt", 2, "x y"),
            ("train/other/a/1.txt", 1, "z"),
            ("train/b/blank.txt", 0, ""),
            ("train/c++/my doc.txt", 3, "p q r"),
        ],
    )


def test_large_tree_is_listed_in_multiple_passes(spark, tmp_path):
    listing = MountedTree(
        spark, write_files(tmp_path, VISIBLE | HIDDEN), entries_per_walk=1
    )
    assert_rows(listing.paths, [(path,) for path in VISIBLE])
    assert_rows(listing.hidden_paths, [(path,) for path in HIDDEN])


def test_flat_directory_is_listed_in_bounded_batches(spark, tmp_path, monkeypatch):
    udfs, df_cls = [], type(spark.range(1))
    monkeypatch.setattr(
        df_cls,
        "mapInArrow",
        lambda *args, orig=df_cls.mapInArrow: udfs.append(args[1]) or orig(*args),
    )
    listing = MountedTree(
        spark,
        write_files(tmp_path, {str(i): "" for i in range(95)}),
        entries_per_walk=10,
    )
    assert listing.paths.count() == 95
    assert max(map(len, udfs[0]([pa.record_batch({"path": [""]})]))) == 10


def test_from_tree_uses_session_filesystem_config(spark, tmp_path, configure):
    files = {"a/1": b"x", "a/empty": b"", "c++/deep/my 50%.txt": b"y", "top": b"z"}
    write_files(tmp_path / "my [tree]", files | HIDDEN)
    configure("fs.viewfs.mounttable.store.link./data", tmp_path.as_uri())
    corpus = Corpus.from_tree(spark, "viewfs://store/data/my [tree]", with_root=False)
    assert_rows(corpus.files().select("path", "content"), files.items())
    assert_rows(class_doc_counts(corpus.names()), [("a", 2), ("deep", 1), (None, 1)])


def test_counting_does_not_read_file_contents(spark, tmp_path):
    write_files(tmp_path, {"a/huge": ""})
    # Create a sparse file that uses no disk space but is far too large to read.
    os.truncate(tmp_path / "a/huge", 1 << 40)
    try:
        assert_rows(
            class_doc_counts(Corpus.from_tree(spark, str(tmp_path)).names()), [("a", 1)]
        )
    finally:
        os.truncate(tmp_path / "a/huge", 0)


def test_dangling_symlink_raises_on_count_and_read(spark, tmp_path):
    write_files(tmp_path, {"a/1": "x"})
    (tmp_path / "a/link").symlink_to(tmp_path / "nowhere")
    corpus = Corpus.from_tree(spark, str(tmp_path))
    for df in (class_doc_counts(corpus.names()), corpus.lines()):
        with pytest.raises(PythonException, match="a/link"):
            df.collect()


def test_all_non_empty_files_are_classified(spark, corpus, tmp_path):
    train_job(
        create_texts_df(spark, [(1, "first", "x"), (2, "second", "g")]),
        str(tmp_path / "model"),
    )
    actual = classify_files_job(
        str(tmp_path / "model"), corpus, str(tmp_path / "predictions")
    ).collect()
    expected = []
    for path, raw in VISIBLE.items():
        terms = (gzip.decompress(raw) if path.endswith(".gz") else raw).split()
        probability = 0.5 * 0.5 ** (len(terms) - terms.count(b"x") - terms.count(b"g"))
        expected_label = "second" if b"g" in terms else "first"
        if raw:
            expected.append(
                (f"train/{path}", len(terms), expected_label, math.log(probability))
            )
    assert_rows(actual, expected)


def test_ingest_preserves_file_checksums(spark, tmp_path):
    files = VISIBLE | {"top": b"t"}
    ingested = ingest_job(
        spark, write_files(tmp_path / "tree", files | HIDDEN), str(tmp_path / "table")
    )
    expected = [
        (
            path,
            *[None, *path.split("/")][-2:],
            len(raw),
            hashlib.sha256(raw).hexdigest(),
        )
        for path, raw in files.items()
    ]
    assert_rows(build_manifest(ingested), expected)


def test_unreadable_file_raises_on_count(spark, tmp_path):
    corpus = Corpus.from_tree(spark, write_files(tmp_path, {"a/1": "x", "a/2": "y"}))
    (tmp_path / "a/2").unlink()
    with pytest.raises(PythonException, match="a/2"):
        class_doc_counts(corpus.files()).collect()


def test_corrupt_gzip_file_raises(spark):
    # The file intentionally has a .gz extension but uncompressed content.
    corpus = Corpus.from_table(
        create_df(spark, "path string, content binary", [("a/1.gz", b"plain")])
    )
    with pytest.raises(PythonException, match="gzip"):
        corpus.lines().collect()


def test_error_identifies_missing_directory_or_invalid_column(spark, tmp_path):
    with pytest.raises(StorageError, match="nowhere"):
        Corpus.from_tree(spark, str(tmp_path / "nowhere"))
    with pytest.raises(InvalidInputError, match="content"):
        Corpus.from_table(create_df(spark, "path string, content string", []))


def test_audit_reports_issues_in_directory_trees(spark, tmp_path):
    train = {
        "a/clean": "x\n",
        "a/odd": " x y\n\nz \n",
        "old/a/clean": "x",
        "a/.swp": "\n",
        "b/void": "",
    }
    test = {"a/clean": "x", "a/my doc": "x", "b/1": "x"}
    directories = write_files(tmp_path / "train", train), write_files(
        tmp_path / "test", test
    )
    assert_rows(
        audit_corpus(
            *(Corpus.from_tree(spark, directory) for directory in directories)
        ),
        [
            ("train/a/.swp", "hidden", 1),
            ("train/a/clean", "name_clash", 1),
            ("train/old/a/clean", "name_clash", 1),
            ("train/a/odd", "blank_line", 1),
            ("train/a/odd", "padded_line", 2),
            ("train/a/odd", "multiword_line", 1),
            ("train/b/void", "empty", 1),
            ("train/b/void", "untrained_class", 1),
            ("test/b/1", "untrained_class", 1),
            ("test/a/my doc", "space_in_name", 1),
        ],
    )
