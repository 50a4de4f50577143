import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termtally.llm import queries, queries_sql
from termtally.llm.repeated_lines import drop_repeated_lines, find_repeated_lines
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import assert_matches_sql, assert_rows

FOOTER = "All rights reserved by nobody"


def brute_force(rows, min_chars=20, min_docs=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    max_doc_id_by_line = {
        line: max(
            (doc_id for doc_id, _ in docs),
            key=lambda doc_id: (doc_id is not None, doc_id or 0),
        )
        for line, docs in docs_by_line.items()
        if len(line) >= min_chars and len(docs) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            max_doc_id_by_line.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        cleaned_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        yield doc_id, len(lines), [
            position for position, keep in enumerate(keep_mask) if not keep
        ], cleaned_text


def test_repeated_line_is_kept_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n{FOOTER}\n\n{FOOTER}\n"),
        (7, f"{FOOTER}\nlast\n{FOOTER}"),
        (2, f" \t{FOOTER.upper()}\x0b\r"),
        (None, f"{FOOTER}\nno id"),
    ]
    expected = [
        (1, 5, [1, 3], "first\n\n"),
        (7, 3, [], rows[1][1]),
        (2, 1, [0], ""),
        (None, 2, [0], "no id"),
    ]
    assert_rows(find_repeated_lines(documents(spark, rows)), expected)


def test_lines_just_below_thresholds_are_kept(spark):
    short_line = "é" * 18 + "🙂"
    min_length_line = "é" * 19 + "🙂"
    two_doc_line = "in two documents, and often there"
    rows = [(i, f"  {short_line}  \n{min_length_line}") for i in range(3)]
    rows += [
        (10, f"{two_doc_line}\n{two_doc_line}"),
        (11, two_doc_line),
        (11, two_doc_line),
    ]
    rows += [
        (20 + i, f"{letter} only A-Z are folded") for i, letter in enumerate("ÉéÉ")
    ]
    rows += [
        (30 + i, f"{space}only ASCII is trimmed") for i, space in enumerate(" \xa0\x1f")
    ]
    modified_docs = find_repeated_lines(documents(spark, rows)).filter(
        F.size("dropped") > 0
    )
    assert_rows(modified_docs.select("doc_id", "dropped"), [(0, [1]), (1, [1])])


@pytest.mark.parametrize(("min_chars", "min_docs"), [(20, 3), (0, 2)])
def test_random_and_edge_case_rows_match_brute_force(spark, min_chars, min_docs):
    rng = random.Random(3)
    pool = [f"{prose(seed, seed % 7)} {'Ünï' * (seed % 2)}" for seed in range(300)]

    def random_line():
        return (
            rng.choice(["", " ", "\t"])
            + rng.choice([str, str.upper])(rng.choice(pool))
            + rng.choice(["", "\r"])
        )

    rows = [
        (
            rng.choice([None, *range(150)]),
            "\n".join(random_line() for _ in range(i % 9)),
        )
        for i in range(200)
    ]
    rows += edge_case_rows() + rows[:20]
    actual = find_repeated_lines(documents(spark, rows), min_chars, min_docs)
    assert_rows(actual, brute_force(rows, min_chars, min_docs))


def test_long_text_is_reassembled_in_line_order(spark):
    text = "\n".join(FOOTER if i % 2 else f"line {i}" for i in range(200_000))
    rows = [(1, text), (2, FOOTER), (3, FOOTER)]
    assert_rows(find_repeated_lines(documents(spark, rows)), brute_force(rows))


def test_dropping_lines_preserves_all_rows_and_columns(spark):
    docs = documents(
        spark,
        [(1, f"a\n{FOOTER}"), (1, f"a\n{FOOTER}"), (2, FOOTER), (3, FOOTER), (4, None)],
    )
    cleaned = drop_repeated_lines(
        docs.withColumns(dict.fromkeys(["lines", "kept", "dropped"], F.lit(0)))
    )
    assert cleaned.dtypes[: len(docs.columns)] == docs.dtypes
    expected = [(1, "a"), (1, "a"), (2, ""), (3, FOOTER), (4, None)]
    assert_rows(
        cleaned.select("doc_id", "text", "doc", "kept"),
        [(*row, "extra", 0) for row in expected],
    )


@pytest.mark.parametrize("operator", [find_repeated_lines, drop_repeated_lines])
def test_empty_table_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_plan_uses_salted_join_without_python_udfs_or_broadcasts(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("termtally.llm.repeated_lines.materialize", lambda df: df)
    find_repeated_lines(documents(spark, [(1, FOOTER)])).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Broadcast", plan)
    assert re.search(r"Join \[hash_high#\w+, hash_low#\w+, salt#", plan)


def test_repeated_lines_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_lines(spark, sample_dir),
        queries_sql.REPEATED_LINES,
        sample_dir,
    )
