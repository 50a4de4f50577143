"""Score text quality with a factorization machine over word, structure and metadata features.

Feature interactions capture context: for example, few distinct words is a weak signal in a short text but a strong one
in a long text. The model has a fixed size, and scoring is map-only and needs no shuffle.
"""

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.joins import broadcast_if_few_rows
from termtally.llm.factorization import N_PASSES, FactorizationMachine, SparseRows
from termtally.llm.rows import bounded_sample, text_or_empty
from termtally.llm.tasks import text_column
from termtally.llm.words import ASCII_LOWER, Words, hash_ngrams, concat_text_bytes
from termtally.sources.tables import require_columns

log = logging.getLogger(__name__)

THRESHOLD = 0.7
SAMPLE_DOCS = 10_000
SAMPLE_FEATURES = 1 << 23
RANK = 8

_HASH_BITS = 16

# Byte classes whose ratios are used as features. Lowercase letters and non-ASCII bytes make up the remainder.
_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS)))
_BYTE_KINDS = (string.ascii_uppercase, string.digits, _PROSE_MARKS, _SYMBOLS, "\n", " ")
_KIND_OF_BYTE = bytes(
    sum(i for i, chars in enumerate(_BYTE_KINDS, 1) if chr(byte) in chars)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

# The feature vector starts with text statistics: the byte class ratios, five word ratios, and the length.
_N_STATISTICS = len(_BYTE_KINDS) + 6
_N_FEATURES = _N_STATISTICS + (1 << _HASH_BITS)
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4
_STATISTIC_SCALE = 0.5


def _count_hash_buckets(
    text_indices: np.ndarray, hashes: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top ``n_bits`` and return the sorted distinct (text index, bucket) pairs with counts."""
    pairs, counts = np.unique(
        text_indices << n_bits | (hashes >> 64 - n_bits).view(np.int64),
        return_counts=True,
    )
    return pairs >> n_bits, pairs & (1 << n_bits) - 1, counts


def _byte_ratios(texts: pa.Array) -> np.ndarray:
    content, offsets = concat_text_bytes(texts)
    n_classes = len(_BYTE_KINDS) + 1
    lengths = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * n_classes, lengths) + np.frombuffer(
        content.translate(_KIND_OF_BYTE), "u1"
    )
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    return counts[:, 1:] / np.maximum(lengths, 1)[:, None]


def _word_ratios(
    words: Words, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the ratios of short words, top-word repeats, adjacent duplicates, repeated words and repeated trigrams."""
    n_texts = len(words.counts)
    n_short = np.bincount(
        text_indices[np.diff(words.bounds) <= _SHORT_WORD_BYTES + 1], minlength=n_texts
    )
    adjacent_repeats = np.bincount(
        text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        minlength=n_texts,
    )
    word_rows, _, counts = _count_hash_buckets(text_indices, hashes, 40)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_rows, counts - 1)
    is_same_text = text_indices[2:] == text_indices[:-2]
    trigram_rows, _, trigram_counts = _count_hash_buckets(
        text_indices[2:][is_same_text], hash_ngrams(hashes, 3)[is_same_text], 40
    )
    repeats = np.bincount(word_rows, counts - 1, n_texts), np.bincount(
        trigram_rows, trigram_counts - 1, n_texts
    )
    return (
        np.column_stack([n_short, max_repeats, adjacent_repeats, *repeats])
        / np.maximum(words.counts, 1)[:, None]
    )


def extract_features(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Build a sparse feature row per text from its statistics, L2-normalized hashed words and hashed metadata."""
    words = Words.split(texts, ASCII_LOWER)
    hashes = words.hashes()
    text_indices = words.owners()
    n_texts = len(texts)
    ratios = np.hstack([_byte_ratios(texts), _word_ratios(words, hashes, text_indices)])
    statistics = np.column_stack([np.sqrt(ratios), np.log1p(words.counts)])
    word_rows, buckets, counts = _count_hash_buckets(text_indices, hashes, _HASH_BITS)
    metadata_buckets = metadata.ravel() % (1 << _HASH_BITS)
    entries = (
        (*np.divmod(np.arange(statistics.size), _N_STATISTICS), statistics.ravel()),
        (word_rows, _N_STATISTICS + buckets, np.sqrt(counts / words.counts[word_rows])),
        (
            np.repeat(np.arange(n_texts), metadata.shape[1]),
            _N_STATISTICS + metadata_buckets,
            np.ones(metadata.size),
        ),
    )
    rows, features, values = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.searchsorted(rows[order], np.arange(n_texts + 1)),
        features[order],
        values[order],
    )


def _extract_batch_features(batch: pa.RecordBatch) -> SparseRows:
    metadata_hashes = batch["metadata"].flatten().to_numpy()
    return extract_features(
        batch["text"],
        metadata_hashes.reshape(len(batch), len(metadata_hashes) // len(batch)),
    )


def _feature_lists(batch: pa.RecordBatch) -> pa.Array:
    offsets, features, values = _extract_batch_features(batch)
    entries = pa.StructArray.from_arrays(
        [features, values.astype(np.float32)], ["feature", "value"]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(i), field) for i, field in enumerate(metadata))
    ).cast("array<bigint>")


@dataclass(frozen=True)
class _Scorer:
    """A factorization machine plus the means and standard deviations used to standardize the text statistics."""

    means: np.ndarray
    spreads: np.ndarray
    machine: FactorizationMachine | None = None

    @classmethod
    def fit(
        cls, rows: SparseRows, targets: np.ndarray, rank: int, n_passes: int
    ) -> Self:
        statistics = rows.values[rows.features < _N_STATISTICS].reshape(
            -1, _N_STATISTICS
        )
        scaler_params = statistics.mean(axis=0), np.maximum(
            statistics.std(axis=0), _MIN_STDDEV
        )
        standardized = cls(*scaler_params)._standardized(rows)
        return cls(
            *scaler_params,
            FactorizationMachine.fit(
                standardized, targets, _N_FEATURES, rank, n_passes
            ),
        )

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.machine.probabilities(
            self._standardized(_extract_batch_features(batch))
        )

    def _standardized(self, rows: SparseRows) -> SparseRows:
        is_statistic = rows.features < _N_STATISTICS
        values = rows.values.astype(float)
        z_scores = (
            values[is_statistic].reshape(-1, _N_STATISTICS) - self.means
        ) / self.spreads
        values[is_statistic] = (
            _STATISTIC_SCALE * z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
        )
        return rows._replace(values=values)


class QualityClassifier:
    """Document-level quality classifier. Null and blank texts have no words, and duplicate rows get the same score."""

    def __init__(self, scorer: _Scorer | None, metadata: Sequence[Column]):
        self._scorer = scorer
        self._metadata = metadata

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        sample_docs: int = SAMPLE_DOCS,
        sample_features: int = SAMPLE_FEATURES,
        rank: int = RANK,
        n_passes: int = N_PASSES,
    ) -> Self:
        """Train on ``docs`` joined by ``doc_id`` to ``labels``, whose ``quality`` is 0 or 1.

        ``metadata`` lists categorical column expressions over ``docs``, such as the host; null is its own category.
        The training sample is capped at ``sample_docs`` documents and ``sample_features`` total feature entries.
        Training makes at least ``n_passes`` passes over the sample.

        Label rows containing nulls are dropped, and conflicting labels are averaged. If an id has several texts, the
        one that sorts first is used. If there are no labelled documents, every document scores 1.
        """
        require_columns(docs, {"doc_id": None, "text": None})
        require_columns(labels, {"doc_id": None, "quality": None})
        targets = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("target"))
        )
        content = F.struct(
            text_or_empty().alias("text"), _hash_metadata(metadata).alias("metadata")
        )
        sample = (
            docs.select("doc_id", content.alias("content"))
            .join(
                broadcast_if_few_rows(bounded_sample(targets, None, sample_docs)),
                "doc_id",
            )
            .groupBy("doc_id", "target")
            .agg(F.min("content").alias("content"))
        )
        inputs = {name: F.col(f"content.{name}") for name in ("text", "metadata")}
        entries = text_column(
            docs.sparkSession,
            _feature_lists,
            "array<struct<feature: int, value: float>>",
            **inputs,
        )
        table = (
            sample.select("doc_id", "target", entries.alias("entries"))
            .withColumn(
                "n_so_far",
                F.sum(F.size("entries")).over(
                    Window.orderBy(F.hash("doc_id"), "doc_id")
                ),
            )
            .filter(F.col("n_so_far") <= sample_features)
            .toArrow()
        )
        if not table.num_rows:
            log.warning("no document has a quality label, so all will be accepted")
            return cls(None, metadata)
        entry_lists = table["entries"].combine_chunks()
        rows = SparseRows(
            entry_lists.offsets.to_numpy(),
            *(field.to_numpy() for field in entry_lists.values.flatten()),
        )
        return cls(
            _Scorer.fit(rows, table["target"].to_numpy(), rank, n_passes), metadata
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that quality is 1. Empty input returns no rows."""
        return docs.select("doc_id", self._score_of(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._score_of(docs) >= threshold)

    def _score_of(self, docs: DataFrame) -> Column:
        if self._scorer is None:
            return F.lit(1.0)
        broadcast_scorer = docs.sparkSession.sparkContext.broadcast(self._scorer)
        inputs = {"text": text_or_empty(), "metadata": _hash_metadata(self._metadata)}
        return text_column(
            docs.sparkSession,
            lambda batch: broadcast_scorer.value.score(batch),
            "double",
            **inputs,
        )
