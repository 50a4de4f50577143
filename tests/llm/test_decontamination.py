import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally.llm import edit_matching
from termtally.llm.decontamination import drop_contaminated, find_contamination
from termtally.llm.edit_matching import ItemIndex, closest_passage
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import assert_rows, measured, create_df


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def reference_edit_distance(pattern, text):
    """Return the minimum substring edit distance and its earliest end position, using full dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_passage(pattern, text) == reference_edit_distance(pattern, text)
    assert closest_passage(pattern * 9, text * 9) == reference_edit_distance(
        pattern * 9, text * 9
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [
        (i, prose(i, n_words, 12)) for i, n_words in enumerate([3, 5, 9, 14, 20, 70])
    ]
    rows = edge_case_rows(300)
    for doc_id in range(120):
        words = rng.choice(items)[1].upper().split()
        for _ in range(rng.randrange(len(words) // 3 + 2)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{prose(doc_id + 50, rng.randrange(9), 12)} «{', '.join(words)}»"
                * rng.choice([1, 2]),
            )
        )
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        closest = [
            (item_id, *reference_edit_distance(item.split(), words), len(item.split()))
            for item_id, item in items
        ]
        matches = [match[:3] for match in closest if 5 * match[1] <= match[3]]
        expected.append((doc_id, bool(matches), len(matches), matches))
    assert {0, 1, 2, 3} <= {match[1] for *_, matches in expected for match in matches}
    benchmark_df = benchmark(
        spark, [*items, items[0], (50, None), (51, ""), (None, "?!")]
    )
    actual = find_contamination(
        documents(spark, rows), benchmark_df, min_words=1, block_bytes=block_bytes
    ).collect()
    assert_rows([(*row[:3], list(map(tuple, row.matches))) for row in actual], expected)


def test_detects_item_at_end_of_long_document_but_not_across_documents(spark):
    item = prose(1, 30).split()
    clean_rows = [
        (1, " ".join(item[:15])),
        (2, " ".join(item[15:])),
        *edge_case_rows(300),
    ]
    docs = (
        documents(spark, [*clean_rows, (3, " ".join([prose(2, 300_000), *item]))])
        .coalesce(1)
        .sort("doc_id")
    )
    assert_rows(
        drop_contaminated(docs, benchmark(spark, [(None, " ".join(item))])),
        documents(spark, clean_rows),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=8),
    st.lists(st.text("abcd", min_size=1, max_size=16), min_size=1, max_size=6),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
    st.sampled_from([0, 0.2, 0.45]),
)
def test_finds_items_with_shared_prefix_regardless_of_split_points(
    prefix, suffixes, noise, error_rate
):
    items = [prefix + suffix for suffix in suffixes]
    texts = [
        *noise,
        *(text + item[:3] + item[4:] + text for text, item in zip(noise, items)),
    ]
    closest = [
        (t, i, *reference_edit_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    index = ItemIndex(pa.array(map(" ".join, items)), error_rate, min_words=1)
    expected = [
        match for match in closest if match[2] <= len(items[match[1]]) * error_rate
    ]
    assert sorted(index.search(pa.array(map(" ".join, texts)))) == expected


def test_shared_template_does_not_generate_spurious_candidates(monkeypatch):
    # The question template is synthetic.
    prefix, calls = "which of the following is", []
    monkeypatch.setattr(
        edit_matching,
        "closest_passage",
        lambda *args: calls.append(args) or closest_passage(*args),
    )
    items = [f"{prefix} {prose(i, 15)}" for i in range(2000)]
    texts = [
        *(f"{prose(5000 + i, 150)} {prefix} {prose(6000 + i, 150)}" for i in range(50)),
        items[7],
    ]
    index = ItemIndex(pa.array(items), 0.2, min_words=5)
    assert (index.pieces.offsets + index.pieces.sizes > 5).all()
    assert index.search(pa.array(texts)) == [(50, 7, 0, 20)] and len(calls) == 1


def test_larger_benchmark_does_not_add_document_scans(spark, tmp_path):
    documents(spark, [(i, prose(i, 20)) for i in range(5000)]).write.parquet(
        str(tmp_path / "docs")
    )
    items = benchmark(spark, [(i, prose(i, 20)) for i in range(40)])
    with measured(spark) as metrics:
        actual = find_contamination(
            spark.read.parquet(str(tmp_path / "docs")), items, block_bytes=300
        ).collect()
    assert sorted(row.doc_id for row in actual if row.contaminated) == list(range(40))
    assert metrics.rows_read // 5000 == 3


def test_short_items_only_match_entire_documents(spark):
    texts = [
        "she said yes to it",
        "YES!",
        "so one two three four five",
        "so one two three four",
    ]
    items = benchmark(
        spark, [(1, "Yes."), (2, "one two three four five"), (3, "one two three four")]
    )
    actual = find_contamination(documents(spark, list(enumerate(texts))), items)
    assert_rows(
        actual.select("doc_id", "matches.item_id"),
        [(0, []), (1, [1]), (2, [2]), (3, [2])],
    )


def test_empty_tables(spark):
    assert_rows(
        find_contamination(documents(spark, [(1, "a")]), benchmark(spark, [])),
        [(1, False, 0, [])],
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
