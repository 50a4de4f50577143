"""Exact passage deduplication using a sparse suffix array.

1. Resolve duplicate anchors within each document and emit the seeds of the remaining anchors. A seed that occurs only
   once cannot be part of any further match.
2. Bucket the suffixes at the other anchors by seed, along with their preceding words. Sort each bucket and extend
   matches between adjacent suffixes in both directions, comparing the actual words.
3. Join the matched spans back to their documents and merge them into complete passages.

To avoid skew, the bucket of a frequent seed is split into shards. Most duplicates match an earlier occurrence in their
own shard. The remaining windows are compared across shards by 128-bit digest: they are hash-partitioned into as many
*lanes* as the bucket has shards, and each shard sends one payload (``parcel``) to each lane. With a shard size of at
least the square root of the bucket size, no group in either stage is much larger than that square root, and the number
of payloads barely exceeds the number of suffixes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.rows import DOC_FIELD, document_key, keyed_texts, text_or_empty
from termtally.llm.suffix_array import (
    Anchors,
    Windows,
    find_anchors,
    match_windows,
    split_duplicate_anchors,
)
from termtally.llm.tasks import (
    SLICE_BYTES,
    Columns,
    bounded_slices,
    map_groups,
    map_texts,
    text_column,
)
from termtally.llm.words import Words
from termtally.sources.scratch import materialize

MIN_WORDS = 50

_SHARD_SIZE = 512
_SUFFIXES_PER_SORT = 4096
_SUFFIXES_SCHEMA = f"bucket bigint, {DOC_FIELD}, start int, n_before int, shard int, n_shards int, context binary"
# A span of repeated words, and the possibly empty subspan to remove because it also occurs earlier.
_EXTENT_FIELDS = ["start", "end", "cut_start", "cut_end"]
_EXTENT_SCHEMA = ", ".join(f"{name} int" for name in _EXTENT_FIELDS)
_DOC_EXTENT_SCHEMA = f"{DOC_FIELD}, {_EXTENT_SCHEMA}"
_SEEDS_SCHEMA = f"{DOC_FIELD}, seeds array<bigint>, echoed array<struct<{_EXTENT_SCHEMA}>>, echoes array<struct<{_EXTENT_SCHEMA}>>"
_WINDOW_SCHEMA = f"{DOC_FIELD}, start int, digest binary"
_MATCHES_SCHEMA = (
    f"{_DOC_EXTENT_SCHEMA}, lane bigint, parcel array<struct<{_WINDOW_SCHEMA}>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REVISION_TYPE = f"struct<text: string, n_repeated_words: bigint, n_removed_words: bigint, removed_spans: {_SPANS_TYPE}>"


def _group_by_text(
    words: Words, text_indices: np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group ``values`` into one list per text. ``text_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.firsts))), values
    )


def _merge_anchor_spans(words: Words, anchors: Anchors, is_cut: bool) -> pa.Array:
    """Return the anchor spans of each text, with overlapping spans merged."""
    is_new_span = anchors.starts >= np.concatenate([[0], anchors.ends])[:-1]
    text_indices = anchors.texts[is_new_span]
    starts = anchors.starts[is_new_span] - words.firsts[text_indices]
    ends = anchors.ends[np.roll(is_new_span, -1)] - words.firsts[text_indices]
    extents = pa.StructArray.from_arrays(
        [starts, ends, starts, ends if is_cut else starts], _EXTENT_FIELDS
    )
    return _group_by_text(words, text_indices, extents)


def _list_seeds(batch: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    words = Words.split(batch["text"])
    distinct, originals, duplicates = split_duplicate_anchors(
        words, find_anchors(words, min_words)
    )
    seeds = _group_by_text(words, distinct.texts, distinct.seeds)
    yield batch["doc"], seeds, _merge_anchor_spans(
        words, originals, is_cut=False
    ), _merge_anchor_spans(words, duplicates, is_cut=True)


def _find_shared_anchors(doc_seeds: DataFrame, shard_size: int) -> DataFrame:
    """Return ``doc, shared``: the indices of anchors with a recurring seed, each with its bucket's ``n_shards``."""
    anchors = doc_seeds.select("doc", F.posexplode("seeds").alias("anchor", "seed"))
    n_shards = F.ceil(F.least(F.col("count") / shard_size, F.sqrt("count"))).cast("int")
    recurring_seeds = (
        anchors.groupBy("seed")
        .count()
        .filter(F.col("count") > 1)
        .select("seed", n_shards.alias("n_shards"))
    )
    shared_anchors = anchors.join(materialize(recurring_seeds).hint("merge"), "seed")
    return shared_anchors.groupBy("doc").agg(
        F.collect_set(F.struct("anchor", "n_shards")).alias("shared")
    )


def _list_suffixes(batch: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    digests, unique_rows = np.unique(
        batch["doc"].field("digest").to_numpy(), return_index=True
    )
    batch = batch.take(unique_rows)
    words = Words.split(batch["text"])
    anchors = split_duplicate_anchors(words, find_anchors(words, min_words)).distinct
    anchor_offsets, n_shards = (
        field.to_numpy() for field in batch["shared"].flatten().flatten()
    )
    anchor_indices = (
        np.searchsorted(
            anchors.texts, pc.list_parent_indices(batch["shared"]).to_numpy()
        )
        + anchor_offsets
    )
    text_indices, seeds, positions, starts, ends = (
        values[anchor_indices] for values in anchors
    )
    shards = (digests[text_indices] + anchor_offsets) % n_shards
    columns = (
        seeds + shards,
        batch["doc"].take(text_indices),
        starts - words.firsts[text_indices],
        positions - starts,
        shards,
        n_shards,
    )
    for rows in bounded_slices(words.bounds[ends] - words.bounds[starts], SLICE_BYTES):
        yield *(column[rows] for column in columns), words.passages(
            starts[rows], ends[rows]
        )


def _build_window_payloads(
    batch: pa.RecordBatch, contexts: Words, windows: Windows, min_words: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the lane ids and, per lane, the ``doc, start, digest`` of windows that may still match in another shard."""
    buckets, shards, n_shards, starts = (
        batch[name].to_numpy() for name in ("bucket", "shard", "n_shards", "start")
    )
    rows, columns = np.nonzero(
        windows.exists & ~windows.has_earlier & (n_shards > 1)[:, None]
    )
    offsets = windows.shifts[rows] + columns
    window_starts = contexts.firsts[rows] + offsets
    content = memoryview(contexts.content)
    byte_ranges = zip(
        contexts.bounds[window_starts].tolist(),
        contexts.bounds[window_starts + min_words].tolist(),
    )
    digests = [xxhash.xxh3_128_digest(content[start:end]) for start, end in byte_ranges]
    fields = (
        batch["doc"].take(rows),
        starts[rows] + offsets,
        pa.array(digests, pa.binary()),
    )
    lanes = (buckets - shards)[rows] + np.frombuffer(b"".join(digests), "<i8")[
        ::2
    ] % n_shards[rows]
    unique_lanes, sizes = np.unique(lanes, return_counts=True)
    by_lane = pa.StructArray.from_arrays(fields, ["doc", "start", "digest"]).take(
        np.argsort(lanes)
    )
    return unique_lanes, pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]), by_lane
    )


def _covered_spans(
    mask: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each anchor's selected windows. They overlap, so they form at most one span."""
    first_starts = offsets + mask.argmax(axis=1)
    last_starts = offsets + mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)
    return first_starts, np.where(
        mask.any(axis=1), last_starts + min_words, first_starts
    )


def _match_suffixes(batch: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Yield one row per matched suffix in sorted buckets, with the document digest as its lane, and one per payload."""
    keys = np.column_stack(
        [batch["bucket"], batch["doc"].field("digest"), batch["start"]]
    )
    batch = batch.filter(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    contexts = Words.split(batch["context"])
    starts = batch["start"].to_numpy()
    windows = match_windows(
        batch["bucket"].to_numpy(), contexts, batch["n_before"].to_numpy(), min_words
    )

    rows = np.flatnonzero(windows.has_equal.any(axis=1))
    docs = batch["doc"].take(rows)
    offsets = starts[rows] + windows.shifts[rows]
    repeated, removed = (
        _covered_spans(mask[rows], offsets, min_words)
        for mask in (windows.has_equal, windows.has_earlier)
    )
    yield docs, *repeated, *removed, docs.field("digest"), pa.nulls(len(rows))

    lanes, payloads = _build_window_payloads(batch, contexts, windows, min_words)
    null_columns = [pa.nulls(len(lanes))] * 5
    yield *null_columns, lanes, payloads


def _match_lanes(batch: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Pass through already matched spans, then yield a span for each payload window that matches across shards."""
    yield batch.select(["doc", *_EXTENT_FIELDS]).filter(
        batch["parcel"].is_null()
    ).columns

    docs, starts, digests = batch["parcel"].flatten().flatten()
    class_ids = digests.dictionary_encode().indices.to_numpy()
    rows = np.flatnonzero(np.bincount(class_ids)[class_ids] > 1)
    doc_ids, doc_digests = docs.take(rows).flatten()
    rows = rows[
        np.lexsort(
            [
                starts.take(rows),
                doc_digests,
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
                class_ids[rows],
            ]
        )
    ]
    span_starts = starts.to_numpy()[rows]
    is_duplicate = np.diff(class_ids[rows], prepend=-1) == 0
    yield docs.take(
        rows
    ), span_starts, span_starts + min_words, span_starts, span_starts + min_words * is_duplicate


def _find_matching_spans(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find matching spans within and across the shards of each bucket.

    Both kinds go through one pipeline with no intermediate checkpoint, so Spark can reuse the text shuffle downstream.
    """
    match_suffixes, match_lanes = (
        partial(match, min_words=min_words) for match in (_match_suffixes, _match_lanes)
    )
    shard_results = map_groups(
        suffixes,
        ["bucket", "doc", "start"],
        match_suffixes,
        _MATCHES_SCHEMA,
        _SUFFIXES_PER_SORT,
    )
    return map_groups(
        shard_results, ["lane"], match_lanes, _DOC_EXTENT_SCHEMA, n_rows=1
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return list(
        zip(starts[is_new_span].tolist(), ends[np.roll(is_new_span, -1)].tolist())
    )


def _revise_batch(batch: pa.RecordBatch) -> list[tuple | None]:
    words = Words.split(batch["text"])
    revisions = [None] * len(batch)
    starts, ends, cut_starts, cut_ends = (
        field.to_numpy() for field in batch["matches"].flatten().flatten()
    )
    match_offsets = np.concatenate(
        [[0], np.cumsum(batch["matches"].value_lengths().fill_null(0).to_numpy())]
    )
    for row in np.flatnonzero(np.diff(match_offsets)):
        match_indices = np.arange(match_offsets[row], match_offsets[row + 1])
        cut_indices = match_indices[cut_starts[match_indices] < cut_ends[match_indices]]
        repeated, removed = _merge_spans(
            starts[match_indices], ends[match_indices]
        ), _merge_spans(cut_starts[cut_indices], cut_ends[cut_indices])
        text = batch["text"][row].as_buffer().to_pybytes()
        byte_offsets = np.append(
            words.origins[words.firsts[row] : words.firsts[row + 1]], len(text)
        )
        boundaries = [
            0,
            *(byte_offsets[word_index] for span in removed for word_index in span),
            len(text),
        ]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        n_repeated, n_removed = (
            sum(end - start for start, end in spans) for spans in (repeated, removed)
        )
        revisions[row] = cleaned_text, n_repeated, n_removed, removed
    return revisions


def _compute_revisions(docs: DataFrame, min_words: int, shard_size: int) -> DataFrame:
    """Return ``doc, text, others, revision`` per row. ``revision`` is null if the text has no repeated passages."""
    keyed_docs = docs.select(
        document_key().alias("doc"),
        "text",
        F.struct("*").dropFields("text").alias("others"),
    )
    doc_seeds = materialize(
        map_texts(
            keyed_texts(docs), partial(_list_seeds, min_words=min_words), _SEEDS_SCHEMA
        )
    )
    candidate_docs = keyed_docs.join(
        _find_shared_anchors(doc_seeds, shard_size).hint("merge"), "doc"
    )
    candidate_texts = candidate_docs.select(
        "doc", text_or_empty().alias("text"), "shared"
    )
    suffixes = map_texts(
        candidate_texts, partial(_list_suffixes, min_words=min_words), _SUFFIXES_SCHEMA
    )
    intra_doc_spans = doc_seeds.select("doc", F.inline(F.concat("echoed", "echoes")))
    spans = _find_matching_spans(suffixes, min_words).unionByName(intra_doc_spans)
    matches = spans.groupBy("doc").agg(
        F.collect_set(F.struct(*_EXTENT_FIELDS)).alias("matches")
    )
    annotated = keyed_docs.join(matches.hint("merge"), "doc", "left")
    text = F.when(F.col("matches").isNotNull(), text_or_empty())
    revision = text_column(
        docs.sparkSession,
        _revise_batch,
        _REVISION_TYPE,
        text=text,
        matches=F.col("matches"),
    )
    return annotated.select("doc", "text", "others", revision.alias("revision"))


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_size: int = _SHARD_SIZE
) -> DataFrame:
    """Return ``doc_id, text, n_repeated_words, n_removed_words, removed_spans`` for each input row.

    Words are split on ASCII whitespace and compared exactly. A word is *repeated* if it is part of a sequence of
    ``min_words`` words that also occurs elsewhere, in the same or another document. It is *removed* from ``text``,
    along with its trailing whitespace, if such a sequence occurs earlier, ordered by id and then position. Spans are
    zero-based, end-exclusive word ranges.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Duplicate rows count as one
    document and do not match each other. Null ids sort first, and texts with the same id are ordered by hash. Empty
    input returns no rows. ``shard_size`` limits the work per task and does not affect the result.
    """
    return _compute_revisions(docs, min_words, shard_size).select(
        "doc.doc_id",
        F.coalesce("revision.text", "text").alias("text"),
        *(
            F.coalesce(f"revision.{name}", F.lit(0)).alias(name)
            for name in ("n_repeated_words", "n_removed_words")
        ),
        F.coalesce("revision.removed_spans", F.array().cast(_SPANS_TYPE)).alias(
            "removed_spans"
        ),
    )


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Clean ``text`` as in :func:`find_repeated_passages` and drop rows whose words were all removed."""
    revised = _compute_revisions(docs, min_words, _SHARD_SIZE)
    updated_row = F.col("others").withField("text", F.coalesce("revision.text", "text"))
    has_words = F.coalesce(F.col("revision.text").rlike(r"\S"), F.lit(True))
    # Use a generator instead of a filter: predicate pushdown would compute every revision twice.
    return revised.select(F.inline(F.when(has_words, F.array(updated_row)))).select(
        *(f"`{name}`" for name in docs.columns)
    )
