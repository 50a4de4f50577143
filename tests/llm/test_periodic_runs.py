import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally.llm.diagonals import find_runs, scan_diagonals
from termtally.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    summarize_runs,
)
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.llm.runs import brute_force_runs, collapsed, summary
from tests.support import assert_rows, create_df

letters = st.lists(st.integers(0, 2), max_size=7)
periodic_texts = st.recursive(
    letters,
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 4)), max_size=3).map(
        lambda runs: [word for words, n_repeats in runs for word in words * n_repeats][
            :400
        ]
    ),
    max_leaves=6,
)


def find_text_runs(*texts, min_words=12):
    words = np.array([word for text in texts for word in text], np.int32)
    return list(
        map(
            tuple,
            find_runs(words, np.cumsum([0, *map(len, texts)]), min_words).tolist(),
        )
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(periodic_texts, min_size=1, max_size=3), st.integers(1, 17))
def test_runs_match_brute_force(texts, min_words):
    expected = [
        (index, *run)
        for index, text in enumerate(texts)
        for run in brute_force_runs(text, min_words)
    ]
    assert find_text_runs(*texts, min_words=min_words) == expected


def test_finds_all_nested_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert find_text_runs(word) == [(0, *run) for run in brute_force_runs(word)]


def test_run_is_yielded_as_soon_as_its_diagonal_ends():
    text = "-xababay."
    stream = iter(
        [
            (pos, text[pos], text[pos - 1], text[pos + 1])
            for pos in range(1, len(text) - 1)
        ]
    )
    bigrams = (
        (pos, text[pos : pos + 2], prev_char, text[pos + 2 : pos + 3])
        for pos, _, prev_char, _ in stream
    )
    assert next(scan_diagonals(bigrams, width=2, min_words=4)) == (2, 5, 2)
    assert next(stream)[0] == 6


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ([0] * 100_000, [(0, 100_000, 1)]),
        ([0] * 50_000 + [1] + [0] * 49_999, [(0, 50_000, 1), (50_001, 49_999, 1)]),
        ([*range(60_000)] * 2, [(0, 120_000, 60_000)]),
        ([word for line in range(20_000) for word in (*range(9), 9 + line)], []),
    ],
    ids=["one word", "two blocks", "a long period", "a log"],
)
def test_texts_with_billions_of_matching_pairs_are_fully_searched(text, expected):
    assert find_text_runs(text) == [(0, *run) for run in expected]


def test_runs_require_twelve_words_and_two_periods(spark):
    phrase = "a b c d e f g"
    texts = [
        "x " * 11,
        "so " + "x\n" * 12 + "X",
        f"{phrase} {phrase}",
        f"{phrase} {phrase[:-1]}",
        "a b " * 6 + "a c",
    ]
    assert_rows(
        find_periodic_runs(documents(spark, list(enumerate(texts)))).collect(),
        [
            (0, 11, [], texts[0].strip()),
            (1, 14, [(1, 12, 1)], "so x X"),
            (2, 14, [(0, 14, 7)], phrase),
            (3, 13, [], texts[3].strip()),
            (4, 14, [(0, 13, 2)], "a b c"),
        ],
    )


def test_edge_case_rows_and_ties_match_brute_force(spark):
    nested = f"{'é ' * 13}{prose(1, 3)} " * 3
    tied = f"{'b c ' * 6}{'a ' * 12}"
    rows = [
        *edge_case_rows(4000),
        (1, nested),
        (1, nested),
        (None, tied),
        (2, prose(2, 3000, n_distinct=2)),
    ]
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    actual = find_periodic_runs(documents(spark, rows))
    assert_rows(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
            for row in actual.collect()
        ],
        [
            (
                doc_id,
                len(words),
                brute_force_runs(words),
                collapsed(words, brute_force_runs(words)),
            )
            for doc_id, words in tokenized
        ],
    )
    assert_rows(
        summarize_runs(actual),
        [(doc_id, *summary(words)) for doc_id, words in tokenized],
    )


def test_finds_run_at_end_of_very_long_text(spark):
    prefix = prose(1, 250_000)
    (row,) = find_periodic_runs(
        documents(spark, [(1, prefix + " and on" * 50)])
    ).collect()
    assert (row.runs, row.collapsed) == ([(250_000, 100, 2)], f"{prefix} and on")


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_tables_without_words(spark, rows):
    assert_rows(
        summarize_runs(find_periodic_runs(documents(spark, rows))),
        [(1, *summary([]))] * len(rows),
    )
    assert_rows(collapse_periodic_runs(documents(spark, rows)), documents(spark, rows))


def test_collapsing_preserves_whitespace_and_other_columns(spark):
    unchanged_texts = ["", " \n", None, "  no\tloop \r\n"]
    periodic_text = "Title\n\n  ha" + " ha" * 20 + "\n\nThe end.\n"
    cases = [
        (periodic_text, "Title\n\n  ha\n\nThe end.\n"),
        *zip(unchanged_texts, unchanged_texts),
    ]
    docs = create_df(spark, "text string, collapsed string", cases)
    assert_rows(
        collapse_periodic_runs(docs), [(expected, expected) for _, expected in cases]
    )


def remove_repeats(text, min_words):
    runs = brute_force_runs(text.encode().split(), min_words)
    repeated_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
    return "".join(
        token for pos, token in enumerate(tokens) if pos not in repeated_positions
    )


@pytest.mark.parametrize("min_words", [4, 12])
def test_collapsing_matches_brute_force(spark, min_words):
    rng = np.random.default_rng(0)
    separators = [" ", " ", "\n", "\t ", "\r\n\r\n", "\x0b\x0c"]
    texts = [
        "".join(rng.choice(separators) + rng.choice(["é", "a\xa0b"]) for _ in range(n))
        for n in range(200)
    ]
    rows = [
        *edge_case_rows(4000),
        *enumerate(texts),
        (None, texts[-1].strip()),
        (7, "so on\n" * 2000),
    ]
    actual = collapse_periodic_runs(documents(spark, rows), min_words).select(
        "doc_id", "text"
    )
    assert_rows(
        actual,
        [(doc_id, text and remove_repeats(text, min_words)) for doc_id, text in rows],
    )
