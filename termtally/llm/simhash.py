"""Near-duplicate document detection using SimHash and exact, tiled comparison of fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared exhaustively by Hamming
distance (XOR and popcount), unless their popcounts differ by more than the radius, which rules out any match.

To avoid quadratic cost in the corpus size, fingerprints are first partitioned into buckets of a few tiles each. When
split into ``radius + m`` bit fields, two matching fingerprints agree on at least ``m`` fields, so they are bucketed once
per combination of ``m`` fields. ``m`` is chosen from the corpus size and only affects cost: no match is ever missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.components import (
    LINKS_SCHEMA,
    propagate_component_min,
    contract_to_stars,
)
from termtally.llm.rows import (
    DOC_FIELD,
    block_pairs,
    keyed_rows,
    keyed_texts,
    with_position,
)
from termtally.llm.tasks import Columns, map_batches, map_texts
from termtally.llm.words import ASCII_LOWER, Words, expand_group_indices
from termtally.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4

_SEED = 42
_TILE_SIZE = 512
_TILES_PER_BUCKET = 16
_MAX_AGREEING_FIELDS = 4
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, with A-Z lowercased."""
    words = Words.split(texts, ASCII_LOWER)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, offsets = expand_group_indices(n_shingles)
    starts = words.firsts[text_indices] + offsets
    shingles = words.passages(starts, starts + widths[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )
    bin_offsets = text_indices * 256
    n_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=n_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def bucket_masks(n_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return the cheapest set of bit masks such that fingerprints within the radius are equal under at least one."""

    def estimate_comparisons(n_agreeing: int) -> float:
        n_values = 2 ** (64 * n_agreeing / (radius + n_agreeing))
        return math.comb(radius + n_agreeing, n_agreeing) * max(
            n_fingerprints / n_values, bucket_size
        )

    n_agreeing = min(range(1, _MAX_AGREEING_FIELDS + 1), key=estimate_comparisons)
    n_fields = radius + n_agreeing
    field_masks = [
        sum(1 << bit for bit in range(field, 64, n_fields)) for field in range(n_fields)
    ]
    return [sum(subset) for subset in combinations(field_masks, n_agreeing)]


def _build_tiles(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    n_nodes = nodes.count()
    bucket_size = tile_size * _TILES_PER_BUCKET
    masks = (
        np.array(bucket_masks(n_nodes, radius, bucket_size), np.uint64)
        .view(np.int64)
        .tolist()
    )
    n_buckets = n_nodes // bucket_size + 1
    buckets = (
        F.pmod(F.xxhash64(F.col("node").bitwiseAND(mask)), F.lit(n_buckets))
        + mask_index * n_buckets
        for mask_index, mask in enumerate(masks)
    )
    bucketed = nodes.select(
        F.explode(F.array(*buckets)).alias("group"),
        F.bit_count("node").alias("ones"),
        "node",
    )
    return (
        with_position(bucketed, "group", "ones", "node")
        .groupBy("group", F.floor(F.col("position") / tile_size).alias("tile"))
        .agg(
            F.min("position").alias("block"),
            F.struct(F.min("ones").alias("fewest"), F.max("ones").alias("most")).alias(
                "summary"
            ),
            F.collect_list("node").alias("content"),
        )
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    for batch in batches:
        edges = []
        for tiles in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tiles)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edges.append(contract_to_stars(left[rows], right[columns]))
        yield contract_to_stars(*map(np.concatenate, zip(*edges)))


def link_fingerprints(
    nodes: DataFrame, radius: int = RADIUS, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return ``node, root`` edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as linking every pair within the Hamming radius.
    """
    pairs = block_pairs(
        _build_tiles(nodes, radius, tile_size),
        lambda left, right: right["fewest"] - left["most"] <= radius,
    )
    return map_batches(pairs, partial(_compare_tiles, radius=radius), LINKS_SCHEMA)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc"], compute_fingerprints(batch["text"], shingle_words)

    return materialize(
        map_texts(keyed_texts(docs), fingerprint_batch, f"{DOC_FIELD}, node bigint")
    )


def _find_canonical_documents(fingerprinted: DataFrame, radius: int) -> DataFrame:
    """Return ``node, leader``: each distinct fingerprint and its component's smallest document key, null ids last."""
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("is_anonymous"), "doc")
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min(sort_key).alias("smallest"))
    )
    components = propagate_component_min(nodes, link_fingerprints(nodes, radius))
    return components.select("node", F.col("smallest.doc").alias("leader"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` for each input row. Empty input returns no rows.

    Fingerprints have 16 hex digits and are linked if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags one canonical document with that id.

    Text shorter than ``shingle_words`` forms a single shingle. Null and blank texts have fingerprint 0 and are linked
    as usual. Long texts are not truncated. Duplicate rows get the same result. Rows with a null id are also linked, but
    ``component_id`` is null if every id in the component is null.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    return fingerprinted.join(
        _find_canonical_documents(fingerprinted, radius), "node"
    ).select(
        "doc.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one canonical row, with all its columns, for each group from :func:`find_near_duplicate_groups`."""
    canonical_keys = (
        _find_canonical_documents(_fingerprint_documents(docs, shingle_words), radius)
        .select(F.col("leader").alias("doc"))
        .distinct()
    )
    return (
        keyed_rows(docs)
        .join(canonical_keys, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )
