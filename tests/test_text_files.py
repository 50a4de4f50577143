import logging
import math
import random

import pytest

from termtally import tokenize
from termtally.errors import InvalidInputError, StorageError
from termtally.sources import layouts
from termtally.sources.quarantine import rejected_path
from termtally.sources.stored_outputs import (
    read_documents,
    read_predictions,
    read_text_model,
)
from termtally.sources.text_files import read_numbered_lines, write_lines
from tests.support import assert_rows, create_df, write_files, read_output_lines

TERM_COUNTS = "label string, term string, n bigint"


@pytest.fixture
def damaged_model(tmp_path):
    # The malformed lines are synthetic test data.
    doc_files = {
        "part-0": "a\t3\nb\t1\n",
        "more/50% b+": "a\t2\na\t1\t1\n",
        "_SUCCESS": "",
        ".part-0.swp": "a\t9\n",
    }
    term_files = {
        "part-0": "a\t x \t3000000000\r\na\tx\t1\nb\tx\ty\t2\n",
        "part-1": "a\tx\tmany\nb\t\t1\nb\ty\t0",
    }
    return write_files(tmp_path / "doc counts", doc_files), write_files(
        tmp_path / "terms", term_files
    )


def test_reads_model_from_all_data_files(spark, tmp_path, damaged_model):
    model = read_text_model(spark, *damaged_model).quarantine(str(tmp_path / "out"))
    assert_rows(
        model.rows,
        [("a", None, 5), ("b", None, 1), ("a", "x", 3_000_000_001), ("b", "x\ty", 2)],
    )
    assert_rows(
        spark.read.parquet(rejected_path(str(tmp_path / "out"), "invalid_model_lines")),
        [
            ("doc_counts", "more/50% b+", "a\t1\t1"),
            ("term_counts", "part-1", "a\tx\tmany"),
            ("term_counts", "part-1", "b\t\t1"),
            ("term_counts", "part-1", "b\ty\t0"),
        ],
    )


def test_strict_mode_rejects_model_with_invalid_lines(spark, damaged_model):
    with pytest.raises(InvalidInputError, match="invalid model lines"):
        read_text_model(spark, *damaged_model).check(strict=True)


def test_read_documents_allows_missing_terms_and_trailing_spaces(spark, tmp_path):
    documents = read_documents(
        spark, write_files(tmp_path, {"p": "a\tmy doc\ty  x\tx \na\t2\n\t3\tx\na\n"})
    )
    assert_rows(
        tokenize(documents.rows, "label", "doc_name"),
        [("a", "my doc", ["y", "x", "x"]), ("a", "2", [])],
    )
    assert_rows(documents.rejected, [("p", "\t3\tx"), ("p", "a")])


def test_predictions_are_read_per_run(spark, tmp_path):
    files = {
        "top": "a\t1\tb\n",
        "first/p": "a\t1\ta\t-1.5E1\tmore\na\t2\n",
        "run_name=a%2Fb/p": "a\t1\ta\tNaN\na\t2\ta\t?",
    }
    predictions = read_predictions(spark, write_files(tmp_path / "runs", files))
    assert_rows(
        predictions.rows,
        [
            ("runs", "a", "1", "b", None),
            ("first", "a", "1", "a", -15.0),
            ("a/b", "a", "1", "a", math.nan),
            ("a/b", "a", "2", "a", None),
        ],
    )
    assert_rows(predictions.rejected, [("first", "p", "a\t2")])


def test_write_lines_overwrites_output_without_quoting(spark, tmp_path):
    write_lines(
        create_df(spark, TERM_COUNTS, [("old", "x", 1), ("", "x", 1)]),
        layouts.TERM_COUNTS,
        str(tmp_path),
    )
    write_lines(
        create_df(spark, TERM_COUNTS, [(" a", '"x, \\y"', 2**40)]),
        layouts.TERM_COUNTS,
        str(tmp_path),
    )
    assert read_output_lines(tmp_path) == [' a\t"x, \\y"\t1099511627776']
    assert not (tmp_path / "_rejected").exists()


def test_unwritable_names_are_quarantined_and_logged(spark, tmp_path, caplog):
    invalid_rows = [
        ("a\tb", "1", "x"),
        ("a", "1\n", "x"),
        ("a", "\r1", "x"),
        ("", "1", "x"),
        (None, "1", "x"),
    ]
    df = create_df(
        spark,
        "label string, doc_name string, terms string",
        [("a", "1", ""), *invalid_rows],
    )
    with caplog.at_level(logging.WARNING):
        write_lines(df, layouts.DOCUMENTS, str(tmp_path))
    assert read_output_lines(tmp_path) == ["a\t1\t"]
    assert_rows(
        spark.read.parquet(rejected_path(str(tmp_path), "unwritable_names")),
        invalid_rows,
    )
    assert "5 unwritable names" in caplog.text


@pytest.mark.parametrize("single_file", [False, True])
def test_sorted_lines_are_in_byte_order_across_files(
    spark, tmp_path, configure, single_file
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    labels = [
        "a",
        "a\x01",
        "a b",
        "B",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "\N{GRINNING FACE}",
    ]
    rows = [
        (label, str(term), 1)
        for label in labels
        for term in random.Random(0).sample(range(9999), 200)
    ]
    counts = create_df(spark, TERM_COUNTS, rows)
    write_lines(
        counts, layouts.TERM_COUNTS, str(tmp_path), sort=True, single_file=single_file
    )

    expected = [
        f"{key}\t1"
        for key in sorted(
            (f"{label}\t{term}" for label, term, _ in rows), key=str.encode
        )
    ]
    assert read_output_lines(tmp_path) == expected
    assert (len(list(tmp_path.glob("part-*"))) == 1) == single_file
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert_rows(read_numbered_lines(spark, str(tmp_path)), enumerate(expected, start=1))


def test_write_lines_does_not_overwrite_unrelated_files(spark, tmp_path):
    df = create_df(spark, TERM_COUNTS, [])
    write_files(tmp_path, {"_thesis.txt": "precious"})
    for path in (tmp_path, tmp_path / "_thesis.txt"):
        with pytest.raises(StorageError, match="thesis.txt"):
            write_lines(df, layouts.TERM_COUNTS, str(path))
    assert (tmp_path / "_thesis.txt").read_text() == "precious"
