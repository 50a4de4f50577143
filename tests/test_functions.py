import datetime
import gzip
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.functions import paths, scores, text, times
from tests.support import assert_rows, instant, create_df

# Synthetic file contents: line endings, byte order marks and invalid UTF-8 sequences in arbitrary order.
VALID_FRAGMENTS = [
    b"a",
    b" ",
    b"\t",
    b"\n",
    b"\r",
    b"\x0b",
    b"\x0c",
    b"\x1c",
    b"\xc2\x85",
    b"\xc2\xa0",
    b"\xe2\x80\xa8",
]
CORRUPT_FRAGMENTS = [
    b"\xef\xbb\xbf",
    b"\xe9",
    b"\xe2\x80",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\x80",
    b"\xc0\xaf",
    b"\x00",
]
CONTENTS = st.lists(
    st.sampled_from(VALID_FRAGMENTS + CORRUPT_FRAGMENTS), max_size=8
).map(b"".join)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(contents=st.lists(CONTENTS, min_size=40, max_size=80, unique=True))
def test_decoding_and_splitting_match_python(spark, contents):
    files = [
        (i, *(("f.gz", gzip.compress(raw)) if i % 3 == 0 else ("f.txt", raw)))
        for i, raw in enumerate(contents)
    ]
    decoded_df = create_df(spark, "i int, name string, content binary", files).select(
        "i",
        text.decode_utf8(text.decompress_content("name", F.col("content"))).alias(
            "text"
        ),
    )
    expected = []
    for i, raw in enumerate(contents):
        clean = (
            raw.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}").encode()
        )
        lines, terms = (
            [chunk.decode() for chunk in chunks]
            for chunks in (clean.splitlines(), clean.split())
        )
        line_terms = [
            line.strip().decode() for line in clean.splitlines() if line.strip()
        ]
        expected.append(
            (i, clean.decode(), lines, terms, line_terms, clean.strip().decode())
        )
    functions = (
        text.split_lines,
        text.split_terms,
        text.split_line_terms,
        text.trim_ascii,
    )
    assert_rows(
        decoded_df.select("*", *(function("text") for function in functions)), expected
    )


def test_ascii_whitespace_matches_regex_whitespace_class():
    assert set(text.ASCII_WHITESPACE) == set(
        re.findall(r"\s", "".join(map(chr, range(256))), re.ASCII)
    )


def test_extracts_path_components(spark):
    expected = [
        ("train/c++/my doc.txt", "c++", "my doc.txt", False),
        ("train/a/deep/1_.txt", "deep", "1_.txt", False),
        ("loose", None, "loose", False),
        ("train/_tmp/a/1", "a", "1", True),
        (".git/1", ".git", "1", True),
    ]
    df = create_df(spark, "path string", [row[:1] for row in expected])
    path_cols = (
        paths.parent_name("path"),
        paths.file_name("path"),
        paths.is_hidden("path"),
    )
    assert_rows(df.select("path", *path_cols), expected)


def test_timestamp_truncation_uses_utc_and_floors_before_epoch(spark):
    df = create_df(
        spark,
        "at timestamp",
        [(instant("2024-01-31T23:59:59.999999"),), (instant("1969-12-31T23:30"),)],
    )
    assert_rows(
        df.select(
            times.utc_hour("at"),
            times.utc_date("at"),
            times.year_month(times.utc_month("at")),
        ),
        [
            (datetime.datetime(2024, 1, 31, 23), datetime.date(2024, 1, 31), "2024-01"),
            (
                datetime.datetime(1969, 12, 31, 23),
                datetime.date(1969, 12, 31),
                "1969-12",
            ),
        ],
    )


def test_scores_within_float_tolerance_are_tied(spark):
    expected = [
        ([-(0.1 + 0.2), -0.3, -9.0], 0, [0, 1, 2]),
        ([-0.3000001, -0.3, -9.0], 1, [1, 0, 2]),
        ([None, -5.0, -4.0], 2, [2, 1]),
        ([None], -1, []),
        ([], -1, []),
    ]
    df = create_df(spark, "s array<double>", [row[:1] for row in expected])
    assert_rows(
        df.select("s", scores.best_score_index("s"), scores.ranked_score_indices("s")),
        expected,
    )


def test_posteriors_are_numerically_stable_for_long_documents(spark):
    df = create_df(spark, "s array<double>", [([-1e6, -1e6 - math.log(3), -2e6],)])
    assert_rows(
        df.select(F.posexplode(scores.posteriors("s"))),
        [(0, 0.75), (1, 0.25), (2, 0.0)],
    )


def test_margins(spark):
    expected = [
        ([-1.0, -4.0, -2.0], [1.0, -3.0, -1.0]),
        ([-1.0, -1.0], [0.0, 0.0]),
        ([-7.0], [0.0]),
    ]
    df = create_df(spark, "s array<double>", [row[:1] for row in expected])
    assert_rows(df.select("s", scores.margins("s")), expected)
