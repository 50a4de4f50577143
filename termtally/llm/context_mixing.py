"""A context-mixing language model that trains on a full corpus with Spark and scores texts in bits per byte.

Training scans the texts once and counts byte 5-grams, with map-side aggregation before the shuffle. These counts hold
everything the contexts depend on, so the remaining steps use only that table: derive the bit counts of every context,
learn mixing weights online on each shard, and average the weights. See :mod:`termtally.llm.bit_mixing` for the model.

The model grows with the corpus. If it fits in one broadcast, texts are scored without a shuffle. Otherwise, blocks of
texts are joined with the counts of their rare contexts; see :mod:`termtally.llm.context_counts`.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.bit_mixing import (
    INITIAL_WEIGHTS,
    TABLE_BYTES,
    BitCounts,
    BitMixer,
    count_grams,
    learn_weights,
)
from termtally.llm.context_counts import HEAD_BYTES, ContextCounts
from termtally.llm.rows import DOC_FIELD, keyed_texts
from termtally.llm.tasks import Columns, map_batches, map_groups, map_texts, text_slices
from termtally.sources.scratch import materialize

_SLICES_PER_SUM = 16
_GRAMS_PER_SHARD = 1 << 17


def _sum_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    slice_counts = (
        pa.table(list(count_grams(batch["text"])), ["gram", "n"])
        for batch in text_slices(batches)
    )
    for tables in batched(slice_counts, _SLICES_PER_SUM):
        partial_sums = (
            pa.concat_tables(tables)
            .group_by("gram", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield partial_sums["gram"].combine_chunks(), partial_sums[
            "n_sum"
        ].combine_chunks()


def _iter_shards(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the n-grams and counts of each shard in the batch."""
    shards, ngrams, counts = (batch[name].to_numpy() for name in ("shard", "gram", "n"))
    boundaries = np.flatnonzero(np.diff(shards)) + 1
    return zip(np.split(ngrams, boundaries), np.split(counts, boundaries))


def _fit_weights(ngrams: DataFrame, counts: ContextCounts) -> np.ndarray:
    def fit_shards(
        batch: pa.RecordBatch, tables: tuple[BitCounts, ...]
    ) -> Iterator[Columns]:
        for shard in _iter_shards(batch):
            yield np.arange(INITIAL_WEIGHTS.size), learn_weights(*shard, tables).ravel()

    n_shards = max(math.ceil(ngrams.count() / _GRAMS_PER_SHARD), 1)
    ngrams = ngrams.withColumn("draw", F.xxhash64("gram")).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    )
    shard_mapper = partial(
        map_groups, ngrams, ["shard", "draw"], n_rows=_GRAMS_PER_SHARD
    )
    schema = "place int, weight double"
    weights_df = counts.map_blocks(
        ngrams, shard_mapper, lambda batch: batch["gram"].to_numpy(), fit_shards, schema
    )
    weights = INITIAL_WEIGHTS.copy()
    for index, weight in weights_df.groupBy("place").avg("weight").collect():
        weights.flat[index] = weight
    return weights


class ContextMixingModel:
    """A byte-level model of normalized text: words with A-Z lowercased, a space after each, and an end-of-text byte.

    ``mixer`` holds the state sent to every task: the weights and the head of ``counts``.
    """

    def __init__(self, counts: ContextCounts, weights: np.ndarray):
        self.counts = counts
        self.mixer = BitMixer((counts.head,), weights)

    @classmethod
    def fit(cls, docs: DataFrame, *, head_bytes: int = HEAD_BYTES) -> Self:
        """Train on every byte of every row, including duplicates. With empty input, every bit has probability 0.5.

        ``head_bytes`` limits the broadcast size and does not affect scores.
        """
        partial_counts_df = map_batches(
            keyed_texts(docs).select("text"), _sum_grams, "gram bigint, n bigint"
        )
        ngrams_df = materialize(
            partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        counts = ContextCounts.from_grams(ngrams_df, head_bytes)
        return cls(counts, _fit_weights(ngrams_df, counts))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc, doc_id, n_bytes, n_bits, bits_per_byte`` for every row. An empty input returns no rows.

        ``doc`` is the document key. Null and blank texts are scored as just the end-of-text byte, and long texts are
        not truncated. Rows are scored independently, so duplicates get the same result.
        """
        texts_df = keyed_texts(docs)
        weights = self.mixer.weights

        def score_batch(
            batch: pa.RecordBatch, tables: tuple[BitCounts, ...]
        ) -> Iterator[Columns]:
            yield batch["doc"], *BitMixer(tables, weights).code_lengths(batch["text"])

        scored_df = self.counts.map_blocks(
            texts_df,
            partial(map_texts, texts_df, n_bytes=TABLE_BYTES),
            lambda batch: count_grams(batch["text"])[0],
            score_batch,
            f"{DOC_FIELD}, n_bits double, n_bytes bigint",
        )
        bits_per_byte = F.col("n_bits") / F.col("n_bytes")
        return scored_df.select(
            "doc",
            "doc.doc_id",
            "n_bytes",
            "n_bits",
            bits_per_byte.alias("bits_per_byte"),
        )
