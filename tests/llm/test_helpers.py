import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.llm.components import connected_components
from termtally.llm.rows import bounded_sample, with_position
from termtally.llm.tasks import bounded_slices, map_groups, text_slices
from termtally.llm.words import Words
from tests.support import assert_rows, create_df


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b aBé🙂"), min_size=2))
def test_words_split_matches_bytes_split(texts):
    words = Words.split(pa.array(texts, pa.string())[1:])
    encoded = [(text or "").encode() for text in texts[1:]]
    assert words.texts() == [b" ".join(text.split()) for text in encoded]
    actual = [
        encoded[text_index][offset:].split()[0]
        for text_index, offset in zip(words.owners(), words.origins)
    ]
    assert actual == [word for text in encoded for word in text.split()]


def test_normalization_preserves_unicode_letters_and_digits():
    assert Words.folded(pa.array(["«Ça VA», x_2 — ДА 漢!"])).texts() == [
        "ça va x 2 да 漢".encode()
    ]


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    assert list(bounded_slices(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_invalid_utf8_bytes_are_replaced():
    # The second text is deliberately invalid UTF-8.
    texts = pa.array([b"fine", b"caf\xe9", None, b""], pa.binary()).view(pa.string())
    (batch,) = text_slices([pa.record_batch({"text": texts})])
    assert batch["text"].to_pylist() == [
        "fine",
        "caf\N{REPLACEMENT CHARACTER}",
        None,
        "",
    ]


def test_groups_are_not_split_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(500).select((F.col("id") % 25).alias("key"))
    sizes = map_groups(
        df,
        ["key"],
        lambda batch: [np.unique_counts(batch["key"])],
        "key bigint, n bigint",
        30,
    )
    assert_rows(sizes, [(key, 20) for key in range(25)])


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(
        with_position(spark.range(300), F.desc("id")),
        [(i, 299 - i) for i in range(300)],
    )


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df, is_rare = spark.range(3000), F.col("id") < 5
    sample = bounded_sample(df, is_rare, 20).collect()
    assert [sum((row.id < 5) == rare for row in sample) for rare in (True, False)] == [
        5,
        20,
    ]
    assert_rows(bounded_sample(df.repartition(7), is_rare, 20), sample)


def test_connected_components_handles_long_chains_and_large_stars(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7000, 7000),
        (900, 100),
    ]
    expected = [
        *((node, -50) for node in range(-49, 50)),
        *((node, 100) for node in [*range(101, 400), 900]),
    ]
    assert_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )
