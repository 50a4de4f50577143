"""Store a corpus as range-coded token ids in splittable files committed by Spark.

The files are uncompressed Parquet with one row per :mod:`termtally.llm.range_coder` block. Each row holds the encoded
``block`` and the ``doc_ids`` and ``lengths`` of its documents, which never span blocks. ``part`` identifies the row's
partition by the key of its first document, and ``start`` is the block's token offset within that partition. Partitions,
blocks and documents are all sorted by document id, and each block can be decoded independently.
"""

import logging
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.llm.range_coder import decode_block, encode_block
from termtally.llm.rows import keyed_texts, with_part_offsets
from termtally.llm.tasks import Columns, map_batches, text_slices
from termtally.llm.tokenization import (
    ENCODING_BYTES,
    END_ID,
    broadcast_tokenizer,
    worker_encoder,
)
from termtally.sources.tables import read_parquet

log = logging.getLogger(__name__)

BLOCK_IDS = 1 << 21

# Each encoder call scans its entire word cache, so fewer, larger calls are cheaper.
_SLICES_PER_CALL = 3

_BLOCKS_SCHEMA = """
    part struct<doc_id: bigint, digest: bigint>, start bigint, n_ids bigint,
    doc_ids array<bigint>, lengths array<int>, block binary
"""
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# Rows are megabytes each, so check the size after every row to keep row groups small enough to read at once.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _iter_document_blocks(
    documents: Iterator[tuple[dict, np.ndarray]], block_ids: int
) -> Iterator[tuple]:
    """Pack whole documents into blocks of at most ``block_ids`` tokens, yielding ``(keys, lengths, token_ids)``.

    An oversized document gets its own block.
    """
    keys, id_lists, n_ids = [], [], 0
    for key, ids in documents:
        if keys and n_ids + len(ids) > block_ids:
            yield keys, list(map(len, id_lists)), np.concatenate(id_lists)
            keys, id_lists, n_ids = [], [], 0
        keys.append(key)
        id_lists.append(ids)
        n_ids += len(ids)
    if keys:
        yield keys, list(map(len, id_lists)), np.concatenate(id_lists)


def _id_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a partition's first and last ``doc_id``, or nulls if its ids are not strictly increasing."""
    bounds = []
    for batch in batches:
        ids = bounds[-1:] + batch["doc_id"].to_pylist()
        if None in ids or any(prev_id >= next_id for prev_id, next_id in pairwise(ids)):
            bounds = [None, None]
            break
        bounds = [(bounds or ids)[0], ids[-1]]
    yield bounds[:1], bounds[1:]


def is_sorted_by_id(df: DataFrame) -> bool:
    """Check whether a file scan yields strictly increasing document ids, ignoring the order of its partitions.

    Reads only ``doc_id`` and collects one row per partition.
    """
    ranges = map_batches(
        df.select("doc_id"), _id_range, "first bigint, last bigint"
    ).collect()
    return all(row.first is not None for row in ranges) and all(
        a.last < b.first for a, b in pairwise(sorted(ranges))
    )


def _is_output_sorted(spark: SparkSession, path: str) -> bool:
    """Check whether the written document ids strictly increase within blocks, across blocks and across partitions."""
    blocks = read_parquet(spark, path, _BLOCKS_SCHEMA).select(
        "part",
        "start",
        F.array_min("doc_ids").alias("first"),
        F.array_max("doc_ids").alias("last"),
        (
            F.col("doc_ids")
            == F.sort_array(F.array_distinct(F.array_compact("doc_ids")))
        ).alias("ascends"),
    )

    def merge_ranges(df: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
        prev_last = F.lag("last").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        )
        checked = df.withColumn(
            "ascends",
            F.col("ascends") & F.coalesce(prev_last < F.col("first"), F.lit(True)),
        )
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        return checked.groupBy(*group_cols).agg(
            *bounds, F.bool_and("ascends").alias("ascends")
        )

    return (
        merge_ranges(merge_ranges(blocks, ["part"], "start"), [], "part")
        .first()
        .ascends
        is not False
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
    presorted: bool = False,
) -> None:
    """Tokenize each row with ``tokenizer_file``, append ``end_id`` and write the token ids to a new directory.

    A null or empty text yields only ``end_id``, and a text with more than ``block_ids`` tokens gets an oversized block.
    Rows are not deduplicated. Null document ids sort first, and ties are broken by text hash. Empty input produces a
    directory with no blocks. If the directory already exists, the write fails and leaves it unchanged.

    ``presorted`` skips the full shuffle for a stored table that satisfies :func:`is_sorted_by_id`. It is only a hint,
    since Spark may partition the same files differently when executors are added or removed. The output order is
    validated after the write; if it is wrong, the texts are sorted and the directory is overwritten.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in map(
            pa.concat_batches,
            batched(text_slices(batches, ENCODING_BYTES), _SLICES_PER_CALL),
        ):
            ids, offsets = worker_encoder(definition.value).encode(
                batch["text"], end_id
            )
            yield from zip(batch["doc"].to_pylist(), np.split(ids, offsets[1:-1]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start, part_key = 0, None
        for keys, lengths, ids in _iter_document_blocks(tokenize(batches), block_ids):
            part_key = part_key or keys[0]
            yield [part_key], [start], [len(ids)], [[key["doc_id"] for key in keys]], [
                lengths
            ], [encode_block(ids)]
            start += len(ids)

    texts = keyed_texts(docs)
    sort_cols = ("doc.doc_id", "doc.digest")
    if presorted:
        map_batches(texts, encode, _BLOCKS_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(path)
        if _is_output_sorted(docs.sparkSession, path):
            return
        log.warning(
            "the documents did not come in the order of their ids, so they are sorted and written again"
        )
    blocks = map_batches(
        texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        encode,
        _BLOCKS_SCHEMA,
    )
    blocks.write.options(**_FILE_OPTIONS).parquet(
        path, mode="overwrite" if presorted else "error"
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for each stored document, plus ``ids`` if ``with_ids`` is set.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the checksum of its token ids as little-endian
    32-bit integers. Every block is decoded and validated regardless of ``with_ids``; a corrupt block fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for start, doc_ids, lengths, block in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids = decode_block(block.as_py())
            offsets = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
            if offsets[-1] != len(ids):
                raise InvalidInputError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            checksums = [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ]
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                np.diff(offsets),
                checksums,
            ]
            yield (
                columns + [pa.ListArray.from_arrays(offsets, ids)]
                if with_ids
                else columns
            )

    blocks = with_part_offsets(
        read_parquet(spark, path, _BLOCKS_SCHEMA), F.col("n_ids")
    )
    rebased = blocks.select(
        (F.col("part_offset") + F.col("start")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return map_batches(
        rebased,
        decode,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )
