import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from termtally.llm.repeated_passages import (
    cut_repeated_passages,
    find_repeated_passages,
)
from termtally.llm.suffix_array import find_anchors, split_duplicate_anchors
from termtally.llm.words import Words
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import assert_rows


def brute_force(rows, min_words):
    """Compute the expected rows by comparing every sliding window of every document."""
    distinct = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    words = {
        row: list(re.finditer(r"(\S+)\s*", row[1] or "", re.ASCII)) for row in distinct
    }
    windows = {
        row: list(
            zip(*([word[1] for word in words[row][k:]] for k in range(min_words)))
        )
        for row in distinct
    }
    window_counts = Counter(window for row in distinct for window in windows[row])
    seen = set()
    results = {}
    for row in distinct:
        repeated, removed = set(), set()
        for start, window in enumerate(windows[row]):
            if window_counts[window] > 1:
                repeated.update(range(start, start + min_words))
                if window in seen:
                    removed.update(range(start, start + min_words))
                seen.add(window)
        text = row[1]
        for pos in sorted(removed, reverse=True):
            text = text[: words[row][pos].start()] + text[words[row][pos].end() :]
        results[row] = row[0], text, len(repeated), len(removed)
    return [results[row] for row in rows]


def generate_overlapping_docs(n_docs):
    """Generate documents mixing overlapping excerpts, text from a two-word vocabulary and single-word runs."""
    rng = random.Random(5)
    source = prose(5, 80).split()

    def random_segment():
        start = rng.randrange(len(source))
        excerpt = " ".join(source[start : start + rng.randrange(25)])
        return rng.choice(
            [excerpt, excerpt, prose(rng.random(), 30, 2), "la " * rng.randrange(16)]
        )

    return [
        (
            i,
            " \n".join(
                f"{random_segment()} {prose(rng.random(), 2)}" for _ in range(3)
            ),
        )
        for i in range(n_docs)
    ]


@pytest.mark.parametrize(("min_words", "shard_size"), [(12, 512), (9, 2)])
def test_passage_removal_matches_brute_force_with_and_without_sharding(
    spark, min_words, shard_size
):
    rows = generate_overlapping_docs(150) + edge_case_rows()
    actual = find_repeated_passages(documents(spark, rows), min_words, shard_size)
    assert_rows(actual.drop("removed_spans"), brute_force(rows, min_words))


def generate_periodic_docs(n_docs):
    """Generate documents of periodic runs with varying periods, offsets and lengths. Some share a pattern."""
    rng = random.Random(8)

    def random_run():
        pattern = prose(
            rng.choice([1, 2, rng.random()]), rng.choice([1, 2, 3, 7, 20, 49, 50, 70])
        ).split()
        start = rng.randrange(len(pattern))
        return " ".join(
            (pattern * 300)[start : start + rng.choice([49, 50, 51, 52, 110, 290])]
        )

    return [
        (
            i,
            rng.choice([" ", f" {prose(rng.random(), 3)} "]).join(
                [random_run(), random_run()]
            ),
        )
        for i in range(n_docs)
    ]


@pytest.mark.parametrize("shard_size", [512, 2])
def test_periodic_docs_match_brute_force(spark, shard_size):
    rows = generate_periodic_docs(120)
    rows += rows[:5]
    actual = find_repeated_passages(documents(spark, rows), shard_size=shard_size)
    assert_rows(actual.drop("removed_spans"), brute_force(rows, 50))


@pytest.mark.parametrize("period", [1, 2, 7, 30, 100])
def test_suffix_count_does_not_grow_with_run_length(period):
    words = Words.split(
        pa.array(
            [
                f"{prose(4, period)} " * n_repeats
                for n_repeats in (200, 20_000 // period + 200)
            ]
        )
    )
    short_count, long_count = Counter(
        split_duplicate_anchors(words, find_anchors(words, 50)).distinct.texts
    ).values()
    assert short_count == long_count <= 12


def test_only_passages_of_at_least_fifty_words_are_removed(spark):
    long, short = prose(1, 50), prose(2, 49)
    rows = [
        (1, f"a {long} b {short}"),
        (2, f"c  {short} d\n{long.replace(' ', '\t')}\n e"),
    ]
    actual = {
        row.doc_id: row
        for row in find_repeated_passages(documents(spark, rows)).collect()
    }
    assert tuple(actual[1]) == (*rows[0], 50, 0, [])
    assert tuple(actual[2]) == (2, f"c  {short} d\ne", 50, 50, [(51, 101)])


def test_suffix_anchors_are_sparse():
    assert (
        len(find_anchors(Words.split(pa.array([prose(3, 20_000)])), 50).seeds)
        < 20_000 / 15
    )


def test_passage_removal_preserves_other_columns_and_drops_emptied_documents(spark):
    passage = prose(1, 60)
    docs = documents(
        spark, [(1, passage), (2, f"x {passage} y"), (3, passage), (4, None), (5, "")]
    )
    cleaned = cut_repeated_passages(docs)
    assert cleaned.dtypes == docs.dtypes
    assert_rows(
        cleaned, documents(spark, [(1, passage), (2, "x y"), (4, None), (5, "")])
    )


def test_texts_are_shuffled_once(spark, tmp_path, capsys):
    documents(spark, generate_periodic_docs(10)).write.parquet(str(tmp_path / "docs"))
    result = find_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    result.explain()
    assert re.search(r"ReusedExchange \[doc#\d+, text#", capsys.readouterr().out)


def test_empty_table_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
