"""Compute exact per-language counts of all frequent phrases in a corpus.

Texts are split into *segments* at punctuation and line breaks. Each word in a segment starts a *suffix*, truncated to
the maximum phrase length. Suffixes are routed by language and first two words, so all occurrences of a phrase land in
the same shard, where :mod:`termtally.llm.multikey_sort` counts them and prunes infrequent phrases.

A first pass counts single words and the load on each route. Small routes are then packed into shared shards. A skewed
route, such as the one for "of the", is split across as many shards as needed by hashing the whole suffix. In those
shards only maximum-length phrases have complete counts, so shorter phrases are emitted without pruning and Spark sums
their partial counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.multikey_sort import find_frequent_prefixes
from termtally.llm.rows import text_or_empty
from termtally.llm.tasks import Columns, map_batches, map_texts, text_slices
from termtally.llm.words import ASCII_LOWER, Words, to_binary_array, concat_text_bytes
from termtally.sources.scratch import materialize
from termtally.sources.tables import require_columns

UNKNOWN_LANGUAGE = "und"
SHARD_SUFFIXES = 1 << 19

# Bytes that end a segment.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = ASCII_LOWER.translate(
    bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))
)
_IS_DELIMITER = bytes(byte in _DELIMITERS for byte in range(256))
# Pads a suffix past the end of its segment. Words never contain delimiters, so it cannot collide with one.
_END_MARKER = b". "

_N_ROUTES = 1 << 16
_MIN_SHARDS = 1024
_MIN_SHARD_SUFFIXES = 4096
_SLICE_BYTES = 4 << 20
_PAYLOAD_BYTES_PER_SUFFIX = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PAYLOADS_SCHEMA = "shard int, lang string, words binary, counts binary"


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index. Values must be non-negative."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1, append=-2) for column in columns], axis=0)
    )


@dataclass(frozen=True)
class Suffixes:
    """Dictionary-encoded suffixes and their occurrence ``counts``.

    Each row of ``keys`` holds an index into ``languages`` followed by indices into ``vocabulary``. Vocabulary entries
    have a trailing space.
    """

    languages: pa.Array
    vocabulary: pa.Array
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_texts(cls, batch: pa.RecordBatch, max_words: int) -> Self:
        """Build one suffix for each word in the batch's ``text`` column."""
        words, (content, offsets) = Words.split(
            batch["text"], _NORMALIZATION_TABLE
        ), concat_text_bytes(batch["text"])
        (vocabulary, word_ids), languages = (
            words.vocabulary(),
            batch["lang"].dictionary_encode(),
        )
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(content.translate(_IS_DELIMITER), bool)
        )
        segment_starts = np.searchsorted(
            np.repeat(offsets[:-1], words.counts) + words.origins, delimiter_offsets
        )
        bounds = np.union1d(segment_starts, words.firsts)
        n_remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(word_ids))
        windows = sliding_window_view(np.pad(word_ids, (0, max_words)), max_words)[:-1]
        padded = np.where(
            np.arange(max_words) < n_remaining[:, None], windows, len(vocabulary)
        )
        keys = np.column_stack(
            [np.repeat(languages.indices.to_numpy(), words.counts), padded]
        )
        vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([_END_MARKER], vocabulary.type)]
        )
        return cls(languages.dictionary, vocabulary, keys, np.ones(len(keys), np.int64))

    @classmethod
    def from_parcels(cls, batches: Sequence[pa.RecordBatch]) -> Self:
        payloads = pa.concat_batches(batches)
        vocabulary, word_ids = Words.split(payloads["words"]).vocabulary()
        (content, offsets), languages = (
            concat_text_bytes(payloads["counts"]),
            payloads["lang"].dictionary_encode(),
        )
        counts = np.frombuffer(content, "<i8")
        lang_ids = np.repeat(
            languages.indices.to_numpy(), np.diff(offsets) // counts.itemsize
        )
        return cls(
            languages.dictionary,
            vocabulary,
            np.column_stack([lang_ids, word_ids.reshape(len(counts), -1)]),
            counts,
        )

    def take(self, indices: np.ndarray) -> Self:
        return replace(
            self, keys=self.keys.take(indices, axis=0), counts=self.counts[indices]
        )

    def is_word(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids != self.vocabulary.index(_END_MARKER).as_py()

    def with_two_words(self) -> Self:
        return self.take(np.flatnonzero(self.is_word(self.keys[:, 2])))

    def combined(self, n_words: int | None = None) -> Self:
        """Group identical suffixes and sum their counts, first truncating them to ``n_words`` if given."""
        columns = self.keys.T if n_words is None else self.keys.T[: 1 + n_words]
        names = [f"key_{i}" for i in range(len(columns))]
        table = pa.table([*columns, self.counts], [*names, "n"])
        sums = table.group_by(names, use_threads=False).aggregate([("n", "sum")])
        return replace(
            self,
            keys=np.column_stack([sums[name] for name in names]),
            counts=sums["n_sum"].to_numpy(),
        )

    def routing_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's route (a hash bucket of its language and first two words) and its full-key hash."""
        word_hashes = _hash_values(self.vocabulary)
        prefix_hashes = [_hash_values(self.languages)[self.keys[:, 0]]]
        for word_ids in self.keys.T[1:]:
            prefix_hashes.append(
                (prefix_hashes[-1] ^ word_hashes[word_ids]) * _ODD_MULTIPLIER
            )
        return (prefix_hashes[2] >> 32).view(np.int64) % _N_ROUTES, (
            prefix_hashes[-1] >> 32
        ).view(np.int64)

    def parcels(self, shards: np.ndarray) -> Columns:
        """Serialize the suffixes into one payload row per shard and language, avoiding a Spark row per suffix."""
        order = np.argsort(shards * len(self.languages) + self.keys[:, 0])
        shards, ordered = shards[order], self.take(order)
        bounds = _run_bounds(shards, ordered.keys[:, 0])
        max_words = self.keys.shape[1] - 1
        content, offsets = concat_text_bytes(
            self.vocabulary.take(ordered.keys[:, 1:].ravel())
        )
        words = to_binary_array(content, offsets[bounds * max_words])
        counts = to_binary_array(ordered.counts.astype("<i8").tobytes(), bounds * 8)
        return (
            shards[bounds[:-1]],
            self.languages.take(ordered.keys[bounds[:-1], 0]),
            words,
            counts,
        )

    def phrases(self, n_words: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each suffix's language and its first ``n_words`` words joined with spaces."""
        word_ids = self.keys[:, 1:][
            np.arange(self.keys.shape[1] - 1) < n_words[:, None]
        ]
        content, offsets = concat_text_bytes(self.vocabulary.take(word_ids))
        untrimmed = to_binary_array(
            content, offsets[np.concatenate([[0], np.cumsum(n_words)])]
        )
        return self.languages.take(self.keys[:, 0]), pc.ascii_rtrim(
            untrimmed.cast(pa.large_string()), " "
        )


class Routing(NamedTuple):
    """The first shard and shard count of each route. Shards from ``first_spread`` on hold splits of skewed routes."""

    first_shards: np.ndarray
    n_shards: np.ndarray
    first_spread: int

    @classmethod
    def plan(cls, loads: np.ndarray, capacity: int) -> Self:
        """Assign routes to shards by suffix count. Each shard targets ``capacity`` suffixes but may get up to double."""
        n_shards = np.maximum(-(-loads // capacity), 1)
        is_skewed = n_shards > 1
        shared_shards = np.cumsum(loads * ~is_skewed) // capacity
        split_offsets = np.cumsum(n_shards * is_skewed) - n_shards
        return cls(
            np.where(is_skewed, shared_shards[-1] + 1 + split_offsets, shared_shards),
            n_shards,
            int(shared_shards[-1]) + 1,
        )

    def shards(self, suffixes: Suffixes) -> np.ndarray:
        routes, hashes = suffixes.routing_hashes()
        return self.first_shards[routes] + hashes % self.n_shards[routes]


def _count_words_and_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield ``lang, word, route, n`` for word counts (null route) and route loads (null language and word)."""
    loads = np.zeros(_N_ROUTES, np.int64)
    for batch in text_slices(batches, _SLICE_BYTES):
        suffixes = Suffixes.from_texts(batch, 2)
        loads += np.bincount(
            suffixes.with_two_words().routing_hashes()[0], minlength=_N_ROUTES
        )
        words = suffixes.combined(1)
        yield *words.phrases(np.ones_like(words.counts)), pa.nulls(
            len(words.counts)
        ), words.counts
    routes = np.flatnonzero(loads)
    yield pa.nulls(len(routes)), pa.nulls(len(routes)), routes, loads[routes]


def _plan_routes(route_counts: DataFrame, shard_suffixes: int) -> Routing:
    """Plan the routing from ``route, n`` counts (at most ``_N_ROUTES`` rows). Even a small corpus gets many shards."""
    table = route_counts.toArrow()
    loads = np.zeros(_N_ROUTES, np.int64)
    loads[table["route"].to_numpy()] = table["n"].to_numpy()
    return Routing.plan(
        loads,
        min(max(int(loads.sum()) // _MIN_SHARDS, _MIN_SHARD_SUFFIXES), shard_suffixes),
    )


def gather_shards(
    batches: Iterator[pa.RecordBatch], fold_bytes: int
) -> Iterator[tuple[int, Suffixes]]:
    """Yield each shard and its suffixes from payload batches sorted by shard.

    A common suffix appears once per corpus slice, so duplicates are merged after every ``fold_bytes`` of new input.
    """
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(_run_bounds(batch["shard"].to_numpy()))
    )
    for shard, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        buffer, n_new_bytes = [], 0
        for chunk in shard_chunks:
            buffer.append(chunk)
            n_new_bytes += chunk.nbytes
            if n_new_bytes > fold_bytes:
                merged = Suffixes.from_parcels(buffer).combined()
                payloads = pa.record_batch(
                    list(merged.parcels(np.full_like(merged.counts, shard))),
                    chunk.schema.names,
                )
                buffer = [payloads.cast(chunk.schema)]
                n_new_bytes = 0
        yield shard, Suffixes.from_parcels(buffer)


def _count_shard_phrases(
    min_count: int,
    first_spread: int,
    fold_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for shard, suffixes in gather_shards(batches, fold_bytes):
        prefix_min_counts = [min_count if shard < first_spread else 1] * (
            suffixes.keys.shape[1] - 1
        )
        rows, lengths, counts = find_frequent_prefixes(
            suffixes.keys, suffixes.counts, [*prefix_min_counts, min_count]
        ).T
        n_words = lengths - 1
        is_phrase = (n_words >= 2) & suffixes.is_word(suffixes.keys[rows, n_words])
        yield *suffixes.take(rows[is_phrase]).phrases(n_words[is_phrase]), counts[
            is_phrase
        ]


class PhraseCounts(NamedTuple):
    """Materialized ``lang, phrase, n`` counts of all single ``words`` and of frequent multi-word ``phrases``."""

    words: DataFrame
    phrases: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shard_suffixes: int = SHARD_SUFFIXES,
) -> PhraseCounts:
    """Count, per ``lang``, all words and the phrases of 2 to ``max_words`` words seen at least ``min_count`` times.

    ``text`` is ASCII-lowercased, split into segments at line breaks and any of ``.,;:!?``, then into words at spaces
    and tabs. A phrase is a sequence of consecutive words within one segment, joined with single spaces. Overlapping
    occurrences are all counted.

    A null language is treated as ``und`` and null text as empty. Texts are never truncated and rows are not
    deduplicated. Other columns are ignored. ``shard_suffixes`` bounds task memory and does not affect the counts.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    require_columns(docs, {"lang": None, "text": None})
    language = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(language.alias("lang"), text_or_empty().alias("text"))
    total = F.sum("n").alias("n")
    partial_stats = map_batches(
        texts,
        _count_words_and_routes,
        "lang string, phrase string, route int, n bigint",
    )
    corpus_stats = materialize(
        partial_stats.groupBy("lang", "phrase", "route").agg(total)
    )
    routing = _plan_routes(corpus_stats.select("route", "n").dropna(), shard_suffixes)
    broadcast_routing = docs.sparkSession.sparkContext.broadcast(routing)

    def build_payloads(batch: pa.RecordBatch) -> Iterator[Columns]:
        suffixes = Suffixes.from_texts(batch, max_words).with_two_words().combined()
        yield suffixes.parcels(broadcast_routing.value.shards(suffixes))

    payloads = (
        map_texts(texts, build_payloads, _PAYLOADS_SCHEMA, _SLICE_BYTES)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    count_fn = partial(
        _count_shard_phrases,
        min_count,
        routing.first_spread,
        shard_suffixes * _PAYLOAD_BYTES_PER_SUFFIX,
    )
    phrases = (
        map_batches(payloads, count_fn, "lang string, phrase string, n bigint")
        .groupBy("lang", "phrase")
        .agg(total)
    )
    words = corpus_stats.filter(F.col("route").isNull()).drop("route")
    return PhraseCounts(words, materialize(phrases.filter(F.col("n") >= min_count)))
