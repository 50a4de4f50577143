import random

import numpy as np
import pytest
import xxhash

from termtally.llm.components import contract_to_stars
from termtally.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.llm.graphs import min_reachable_ids
from tests.support import assert_rows, create_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_groups_match_brute_force(spark):
    similar_rows = [(i, prose(i % 4, 400 + 2 * i)) for i in range(80)]
    rows = [
        *similar_rows,
        (100, prose(0, 400).upper()),
        (101, "a b c d e"),
        (102, "a b c"),
        *edge_case_rows(),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(fingerprints)) > len(set(components)) + 20
    expected = zip(ids, (f"{bits:016x}" for bits in fingerprints), components)
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows)).drop("kept"), expected
    )


@pytest.mark.parametrize("tile_size", [3, 40])
def test_tiling_preserves_connectivity_with_one_or_many_buckets(spark, tile_size):
    rng, fingerprints = random.Random(2), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(bits)
    unsigned = sorted(fingerprints)
    nodes = np.array(unsigned, np.uint64).view(np.int64).tolist()
    assert len(bucket_masks(len(nodes), 4, 16 * tile_size)) == 5
    edges = link_fingerprints(
        create_df(spark, "node bigint", zip(nodes)), 4, tile_size
    ).toArrow()
    roots = min_reachable_ids(
        nodes, lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= 4
    )
    assert dict(zip(*contract_to_stars(*map(np.array, edges.columns)))) == {
        a: b for a, b in zip(nodes, roots) if a != b
    }


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**9, 10**12])
@pytest.mark.parametrize("radius", [0, 4])
def test_fingerprints_within_hamming_radius_share_a_bucket(n_fingerprints, radius):
    rng = random.Random(3)
    masks = bucket_masks(n_fingerprints, radius, 8192)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & flipped_bits for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    text, other = prose(1, 500), prose(2, 500)
    rows = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (None, text),
        (7, other),
        (8, None),
        (9, ""),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, [(2, text), (7, other), (8, None)]),
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
