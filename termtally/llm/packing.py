"""Bin packing of documents into training sequences: large pieces are paired, and small pieces fill the remaining space.

A sequence fits at most two pieces longer than a third of its capacity, so placing them is a matching problem: the
longest piece is paired with the longest one that still fits. Smaller pieces are then placed by best-fit decreasing.

Both steps depend only on the histogram of piece lengths, whose size is bounded by the capacity. The plan is computed
once for the whole corpus, and each piece then looks up its placement by rank. The packing is therefore as dense as on a
single machine, and is independent of how the corpus is partitioned.
"""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termtally.llm.rows import keyed_texts, with_position
from termtally.llm.tasks import Columns, map_batches, map_texts
from termtally.llm.tokenization import (
    ENCODING_BYTES,
    END_ID,
    broadcast_tokenizer,
    worker_encoder,
)
from termtally.llm.words import expand_group_indices
from termtally.sources.scratch import materialize

CAPACITY = 1024

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, ``per_sequence`` each, packed from ``offset``."""

    length: int
    first_sequence: int
    n_sequences: int
    offset: int
    per_sequence: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same layout and remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._n_sequences = 0
        self._by_gap: list[_SequenceRange] = []

    def match_large(self, counts: dict[int, int]) -> None:
        lengths = sorted(counts)
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (counts[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            piece_lengths = (
                [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            sequences = self._open(
                min(
                    counts[length] // piece_lengths.count(length)
                    for length in piece_lengths
                )
            )
            for length in piece_lengths:
                sequences = self._place(sequences, length, 1)
                counts[length] -= sequences.count
                if not counts[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._by_gap, sequences)

    def fit_small(self, length: int, n_pieces: int) -> None:
        while n_pieces:
            best_fit_idx = bisect_left(self._by_gap, (length,))
            if best_fit_idx < len(self._by_gap):
                gap, first, count = self._by_gap.pop(best_fit_idx)
            else:
                gap, first, count = self._open(
                    max(n_pieces // (self._capacity // length), 1)
                )
            per_sequence = min(gap // length, n_pieces)
            n_used = min(count, n_pieces // per_sequence)
            insort(
                self._by_gap,
                self._place(_SequenceRange(gap, first, n_used), length, per_sequence),
            )
            if n_used < count:
                insort(
                    self._by_gap, _SequenceRange(gap, first + n_used, count - n_used)
                )
            n_pieces -= n_used * per_sequence

    def _open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def _place(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        gap, first, count = sequences
        self.placements.append(
            Placement(length, first, count, self._capacity - gap, per_sequence)
        )
        return _SequenceRange(gap - length * per_sequence, first, count)


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces in the length histogram, sorted by ascending length."""
    plan = _PackingPlan(capacity)
    plan.match_large(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length, histogram[length])
    return sorted(plan.placements)


def _split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    tokenizer_definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = worker_encoder(tokenizer_definition.value).encode(
            batch["text"], end_id
        )
        n_pieces = -(-np.diff(offsets) // capacity)
        row_idx, piece_idx = expand_group_indices(n_pieces)
        ends = offsets[row_idx + 1] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, offsets[row_idx])
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        columns = [
            batch["doc_id"].take(row_idx),
            piece_idx,
            starts - offsets[row_idx],
            ends - starts,
            checksums,
        ]
        yield (
            columns + [pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)]
            if with_ids
            else columns
        )

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return map_texts(
        keyed_texts(docs).select("doc.doc_id", "text"),
        split_batch,
        schema,
        ENCODING_BYTES,
    )


def _place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_placements(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lengths, first_sequences, n_sequences, offsets, per_sequence = plan.T
        first_positions = (
            np.cumsum(n_sequences * per_sequence) - n_sequences * per_sequence
        )
        for batch in batches:
            positions = batch["position"].to_numpy()
            plan_idx = np.searchsorted(first_positions, positions, side="right") - 1
            sequences, slots = np.divmod(
                positions - first_positions[plan_idx], per_sequence[plan_idx]
            )
            input_columns = batch.drop_columns("position").columns
            yield *input_columns, first_sequences[plan_idx] + sequences, offsets[
                plan_idx
            ] + slots * lengths[plan_idx]

    ranked = with_position(pieces, "length", "doc_id", "piece", "ids_crc32", "start")
    return map_batches(
        ranked,
        assign_sequences,
        f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece, plus ``ids`` if
    ``with_ids`` is set.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``. It is split only if it exceeds
    the capacity, in which case the first piece holds the remainder and the rest are full. ``start`` is the piece's
    token offset within its document, and ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit
    integers. Sequences are numbered from 0, and their pieces are contiguous from ``offset`` 0.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are placed in ``doc_id`` order. Empty input returns no rows.
    """
    return _place_pieces(
        materialize(_split_into_pieces(docs, tokenizer, capacity, end_id, with_ids)),
        capacity,
    )
