import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.llm import queries, queries_sql
from termtally.llm.collocations import mine_collocations, score_phrases
from termtally.llm.multikey_sort import find_frequent_prefixes
from termtally.llm.phrase_counts import (
    PhraseCounts,
    Routing,
    Suffixes,
    count_phrases,
    gather_shards,
)
from tests.llm.corpora import CLASHING_NAMES, edge_case_rows
from tests.support import assert_matches_sql, assert_rows, create_df


def create_texts_df(spark, rows):
    texts = create_df(spark, "lang string, text string", rows).repartition(3)
    return texts.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CLASHING_NAMES, "phrase", "n", "a", "rank")
        ),
    )


def all_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = segment.split()
            for size in range(1, max_words + 1):
                phrases = zip(*(words[shift:] for shift in range(size)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def brute_force(rows, min_count=10, max_words=3, covering_percent=50, top=2000):
    freq = all_phrases(rows, max_words)
    word_totals = Counter()
    subsumed = set()
    scored_by_lang = {}
    for (lang, words), n in freq.items():
        word_totals[lang] += n * (len(words) == 1)
    candidates = {
        key: n for key, n in freq.items() if len(key[1]) > 1 and n >= min_count
    }
    for (lang, words), n in candidates.items():
        subphrases = {
            (lang, words[i:j]) for j in range(len(words) + 1) for i in range(j)
        } - {(lang, words)}
        subsumed |= {
            key for key in subphrases if 100 * n >= covering_percent * freq[key]
        }
    for lang, words in candidates.keys() - subsumed:
        n, splits = freq[lang, words], [
            (freq[lang, words[:k]], freq[lang, words[k:]]) for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * n * n // (x * y), k, x, y) for k, (x, y) in enumerate(splits)
        )
        scored_by_lang.setdefault(lang, []).append(
            (-score, -n, b" ".join(words), left, right)
        )
    return [
        (
            lang,
            rank,
            phrase.decode(),
            -neg_count,
            left,
            right,
            word_totals[lang],
            -neg_score,
        )
        for lang, entries in scored_by_lang.items()
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(entries)[:top], 1
        )
    ]


def generate_skewed_texts(seed, n_rows):
    """Generate skewed texts in which one bigram accounts for a third of all bigrams."""
    rng = random.Random(seed)
    words = ["of the"] * 12 + [
        "New York",
        "new york city",
        "É",
        "é",
        "漢",
        "\uffff",
        "🙂",
        "a\xa0b",
        "\x00",
        *"abcdef",
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", ". "]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )
        for _ in range(n_rows)
    )
    return [
        (rng.choice(["en", "en", "", "two words", "und", None]), text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.tuples(*[st.integers(0, 4)] * 3), st.integers(1, 3)), max_size=80
    ),
    st.lists(st.integers(1, 6), min_size=3, max_size=3).map(sorted),
)
def test_frequent_prefix_counts_match_brute_force(rows, min_counts):
    counts = Counter(
        keys[:length]
        for keys, weight in rows
        for length in (1, 2, 3)
        for _ in range(weight)
    )
    keys = np.array([keys for keys, _ in rows], int).reshape(-1, 3)
    weights = np.array([n for _, n in rows], int)
    actual = [
        (rows[row][0][:length], n)
        for row, length, n in find_frequent_prefixes(keys, weights, min_counts)
    ]
    assert sorted(actual) == sorted(
        (prefix, n) for prefix, n in counts.items() if n >= min_counts[len(prefix) - 1]
    )


def test_collocations_match_worked_example(spark):
    rows = [
        (
            "en",
            "New York City. " * 10
            + "new\tyork, " * 10
            + "ice cream! " * 12
            + "ice " * 12,
        ),
        ("de", "ice cream"),
    ]
    assert_rows(
        mine_collocations(create_texts_df(spark, rows)),
        [
            ("en", 1, "ice cream", 12, 24, 12, 86, 500_000),
            ("en", 2, "new york city", 10, 20, 10, 86, 500_000),
            ("en", 3, "ice ice ice", 10, 24, 11, 86, 378_787),
        ],
    )


@pytest.mark.parametrize(
    ("shard_suffixes", "options"),
    [
        (1 << 19, {}),
        (40, {"min_count": 3, "top": 5}),
        (100, {"min_count": 2, "max_words": 5, "covering_percent": 30}),
        (100, {"min_count": 1, "max_words": 2}),
    ],
)
def test_random_and_edge_case_rows_match_brute_force(
    spark, configure, shard_suffixes, options
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = generate_skewed_texts(1, 300) + [
        (None, text) for _, text in edge_case_rows(3000)
    ]
    rows += rows[:30]
    actual = mine_collocations(
        create_texts_df(spark, rows), shard_suffixes=shard_suffixes, **options
    )
    assert_rows(actual, brute_force(rows, **options))


def test_counts_long_text_without_truncation(spark):
    counts = count_phrases(
        create_texts_df(spark, [("en", "tick tock " * 600_000)]),
        min_count=10,
        max_words=3,
    )
    assert_rows(counts.words, [("en", "tick", 600_000), ("en", "tock", 600_000)])
    other_phrases = [
        ("en", phrase, 599_999)
        for phrase in ("tock tick", "tick tock tick", "tock tick tock")
    ]
    assert_rows(counts.phrases, [("en", "tick tock", 600_000), *other_phrases])


def test_only_hot_bigrams_are_split_across_shards():
    text = " ".join(f"of the w{i} x{i % 500} y." for i in range(6000))
    suffixes = Suffixes.from_texts(
        pa.record_batch({"lang": ["en"], "text": [text]}), 3
    ).with_two_words()
    routes = suffixes.routing_hashes()[0]
    routing = Routing.plan(np.bincount(routes), capacity=300)
    shards = routing.shards(suffixes)
    assert np.bincount(shards).max() < 400
    assert np.array_equal(shards >= routing.first_spread, routes == routes[0])


def test_merges_duplicate_suffixes_across_batches():
    suffixes = Suffixes.from_texts(
        pa.record_batch({"lang": ["en"], "text": ["one of the"]}), 3
    ).with_two_words()
    batch = pa.record_batch(
        list(suffixes.parcels(np.array([7, 7]))), ["shard", "lang", "words", "counts"]
    )
    ((shard, merged),) = gather_shards(
        iter([batch] * 500), fold_bytes=10 * batch.nbytes
    )
    assert (shard, merged.counts.sum()) == (7, 1000) and len(merged.counts) <= 24


def test_scores_are_exact_beyond_64_bits(spark):
    def create_counts_df(**counts):
        rows = [("en", phrase.replace("_", " "), n) for phrase, n in counts.items()]
        return create_df(spark, "lang string, phrase string, n bigint", rows)

    n = 9_000_000_000_000_000
    counts = PhraseCounts(
        create_counts_df(x=n + 1, y=n, u=2 * n + 1, v=2 * n - 1),
        create_counts_df(x_y=n, u_v=n),
    )
    assert_rows(
        score_phrases(counts, max_words=3).select("phrase", "score"),
        [("x y", 999_999), ("u v", 250_000)],
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "one. word, each")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(create_texts_df(spark, rows)).collect() == []


def test_collocations_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.collocations(spark, sample_dir), queries_sql.COLLOCATIONS, sample_dir
    )
