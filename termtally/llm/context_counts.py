"""Exact bit counts for every context in a corpus, at any cardinality.

The counts grow with the corpus, so they are kept in a DataFrame. The most frequent contexts, up to a size limit, are
broadcast for map-side lookup. They are the hot keys and serve nearly all lookups, so only rare contexts need a join.
These are fetched once per block of a few megabytes rather than once per document, and are returned as one packed
integer per successor byte.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.bit_mixing import N_ORDERS, BitCounts, gram_keys
from termtally.llm.tasks import Columns, map_batches
from termtally.sources.scratch import materialize

HEAD_BYTES = 64 << 20

# One key, plus a count of zeros and a count of ones for each bit of its byte.
_ENTRY_BYTES = 8 + 2 * 8 * 4

# Applies a function to size-bounded blocks of a DataFrame's rows and returns the results with the given schema.
type BlockMapper = Callable[
    [Callable[[pa.RecordBatch], Iterable[Columns]], str], DataFrame
]


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield gram_keys(batch["gram"].to_numpy()).ravel(), np.tile(
            batch["n"].to_numpy(), N_ORDERS
        )


def _unpack_bit_counts(packed_counts: pa.StructArray) -> BitCounts:
    contexts, successors = packed_counts.flatten()
    counts, next_bytes = np.divmod(successors.flatten().to_numpy(), 256)
    keys = np.repeat(contexts.to_numpy(), successors.value_lengths()) << 8 | next_bytes
    return BitCounts.from_occurrences(keys, counts)


@dataclass(frozen=True)
class ContextCounts:
    """Counts split into a ``head`` of frequent contexts and an optional ``tail`` of ``context, successors`` rows.

    Each successor packs a byte that follows the context with its count, as ``count * 256 + byte``.
    """

    head: BitCounts
    tail: DataFrame | None

    @classmethod
    def from_grams(cls, ngrams: DataFrame, head_bytes: int) -> Self:
        """Build context counts from a corpus's ``gram, n`` rows, limiting the head to ``head_bytes``."""
        keys_df = (
            map_batches(ngrams, _count_keys, "key bigint, n bigint")
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
        )
        contexts_df = materialize(
            keys_df.groupBy(F.shiftright("key", 8).alias("context")).agg(
                F.floor(4 * F.log2(F.sum("n"))).alias("band"),
                F.collect_list(F.struct("key", "n")).alias("successors"),
            )
        )
        band_sizes_df = contexts_df.groupBy("band").agg(
            (F.sum(F.size("successors")) * _ENTRY_BYTES).alias("n_bytes")
        )
        bands = sorted(band_sizes_df.collect(), reverse=True)
        n_head_bands = np.searchsorted(
            np.cumsum([row.n_bytes for row in bands]), head_bytes, side="right"
        )
        in_head = F.col("band").isin([row.band for row in bands[:n_head_bands]])
        head_table = (
            contexts_df.filter(in_head).select(F.inline("successors")).toArrow()
        )
        head = BitCounts.from_occurrences(
            head_table["key"].to_numpy(), head_table["n"].to_numpy()
        )
        if n_head_bands == len(bands):
            return cls(head, None)
        packed = F.transform(
            "successors",
            lambda successor: successor["n"] * 256 + successor["key"] % 256,
        )
        return cls(
            head,
            contexts_df.filter(~in_head).select("context", packed.alias("successors")),
        )

    def map_blocks(
        self,
        df: DataFrame,
        mapper: BlockMapper,
        get_ngrams: Callable[[pa.RecordBatch], np.ndarray],
        func: Callable[[pa.RecordBatch, tuple[BitCounts, ...]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` on each block that ``mapper`` produces from ``df``, with the count tables for its n-grams.

        Without a tail, no extra shuffle is needed. Otherwise each block is materialized as a single row and joined to
        its tail counts.
        """
        head_bc = df.sparkSession.sparkContext.broadcast(self.head)
        if self.tail is None:
            return mapper(lambda block: func(block, (head_bc.value,)), schema)

        def pack_block(block: pa.RecordBatch) -> Iterator[Columns]:
            contents = block.to_struct_array(), head_bc.value.lacked_contexts(
                get_ngrams(block)
            )
            yield [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in contents
            ]

        def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block_rows, tail in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                tables = (
                    (head_bc.value, _unpack_bit_counts(tail.values))
                    if tail.is_valid
                    else (head_bc.value,)
                )
                yield from func(
                    pa.RecordBatch.from_struct_array(block_rows.values), tables
                )

        packed_df = mapper(
            pack_block,
            f"members array<{df.schema.simpleString()}>, contexts array<bigint>",
        )
        blocks_df = materialize(
            packed_df.withColumn("block", F.monotonically_increasing_id())
        )
        matched_df = blocks_df.select(
            "block", F.explode("contexts").alias("context")
        ).join(self.tail.hint("merge"), "context")
        counts_df = matched_df.groupBy("block").agg(
            F.collect_list(F.struct("context", "successors")).alias("fetched")
        )
        return map_batches(
            blocks_df.join(counts_df.hint("merge"), "block", "left").select(
                "members", "fetched"
            ),
            process_blocks,
            schema,
        )
