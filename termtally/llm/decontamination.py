"""Detect benchmark contamination in documents with word-level fuzzy matching.

See :mod:`termtally.llm.edit_matching` for the search algorithm. If the benchmark's measured size is small, it is
broadcast and the documents are searched without a shuffle. A larger benchmark stays distributed. In that case the
documents are scanned once against a fixed-size bitmap prefilter of the items' pieces (word n-grams), and each document
is searched only for the items whose pieces it contains.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.joins import key_bytes, broadcast_if_few_rows
from termtally.llm.edit_matching import ItemIndex
from termtally.llm.rows import DOC_FIELD, keyed_rows, keyed_texts, text_or_empty
from termtally.llm.tasks import Columns, map_texts
from termtally.llm.words import Words, hash_ngrams
from termtally.sources.scratch import materialize
from termtally.sources.tables import require_columns

ERROR_RATE = 0.2
MIN_WORDS = 5

# A block's index is about eight times the size of its text.
_BLOCK_BYTES = 8 << 20
_PREFILTER_BITS = 28
_LEAKS_SCHEMA = f"{DOC_FIELD}, item_id bigint, distance int, end_word int"

type _Indexer = Callable[[pa.Array], ItemIndex]


def _search_batch(
    batch: pa.RecordBatch, index: ItemIndex, item_ids: pa.Array
) -> Iterator[Columns]:
    row_indices, item_indices, distances, ends = (
        np.array(index.search(batch["text"]), np.int64).reshape(-1, 4).T
    )
    yield batch["doc"].take(row_indices), item_ids.take(item_indices), distances, ends


def _build_item_index(items: pa.Table, indexer: _Indexer) -> tuple[ItemIndex, pa.Array]:
    return indexer(items["text"].combine_chunks()), items["item_id"].combine_chunks()


def _find_candidate_pieces(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return ``doc, piece`` for every ``size, piece`` found in a text. May include a few false positives."""
    sizes = [size for (size,) in pieces.select("size").distinct().collect()]
    slots_df = pieces.select(
        F.shiftrightunsigned("piece", 64 - _PREFILTER_BITS).cast("int").alias("slot")
    )
    bitmasks = (
        slots_df.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)

    def prefilter_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.folded(batch["text"])
        word_hashes = words.hashes()
        doc_indices = words.owners()
        for ngram_hashes in (hash_ngrams(word_hashes, size) for size in sizes):
            slots = (ngram_hashes >> 64 - _PREFILTER_BITS).view(np.int64)
            hits = np.flatnonzero(bitmap_bc.value[slots >> 6] >> (slots & 63) & 1)
            row_indices, candidate_hashes = np.unique(
                [doc_indices[hits], ngram_hashes[hits].view(np.int64)], axis=1
            )
            yield batch["doc"].take(row_indices), candidate_hashes

    return map_texts(texts, prefilter_batch, f"{DOC_FIELD}, piece bigint")


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, indexer: _Indexer, n_blocks: int
) -> DataFrame:
    """Join documents to candidate items by block, so that no row holds more than one block of the benchmark."""

    def extract_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_pieces = indexer(batch["text"]).pieces
        yield batch["item"].take(
            batch_pieces.items
        ), batch_pieces.sizes, batch_pieces.hashes.view(np.int64)

    def search_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = pa.Table.from_struct_array(batch["candidates"].flatten())
        return _search_batch(
            batch,
            *_build_item_index(
                candidates.group_by(
                    candidates.column_names, use_threads=False
                ).aggregate([]),
                indexer,
            ),
        )

    items = materialize(items.withColumn("item", F.xxhash64("item_id", "text")))
    pieces_df = materialize(
        map_texts(items, extract_pieces, "item bigint, size int, piece bigint")
    )
    pairs_df = (
        _find_candidate_pieces(texts, pieces_df)
        .join(pieces_df.hint("merge"), "piece")
        .select("doc", "item")
        .distinct()
    )
    candidates_df = (
        pairs_df.join(items.hint("merge"), "item")
        .groupBy("doc", F.pmod("item", F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("candidates"))
    )
    return map_texts(
        texts.join(candidates_df.hint("merge"), "doc"), search_candidates, _LEAKS_SCHEMA
    )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``doc, item_id, distance, end_word`` for each match. The result may contain duplicates."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    require_columns(benchmark, {"item_id": None, "text": None})
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    ).distinct()
    n_bytes = items_df.agg(key_bytes("text")).first()[0]
    texts_df = keyed_texts(docs)
    indexer = partial(ItemIndex, error_rate=error_rate, min_words=min_words)
    if n_bytes > block_bytes:
        return _find_leaks_by_join(
            texts_df, items_df, indexer, math.ceil(n_bytes / block_bytes)
        )
    index_bc = docs.sparkSession.sparkContext.broadcast(
        _build_item_index(items_df.toArrow(), indexer)
    )
    return map_texts(
        texts_df, lambda batch: _search_batch(batch, *index_bc.value), _LEAKS_SCHEMA
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Check every row against an ``item_id, text`` benchmark and return ``doc_id, contaminated, n_matches, matches``.

    Words are sequences of letters and digits, compared in lowercase. An item of ``n`` words matches if its word-level
    edit distance (insertions, deletions and substitutions) to a passage of the text is at most
    ``floor(n * error_rate)``. Each match has the ``item_id``, the minimum ``distance`` and the ``end_word`` of the
    first passage at that distance.

    An item shorter than ``min_words``, such as "Yes.", appears in many texts by chance, so it only matches texts with
    no more words than the item.

    Texts and items are never truncated; those that are null or have no words match nothing. Items are deduplicated,
    duplicate documents get the same result, and null ids are preserved. An empty benchmark marks every document as
    clean, and an empty ``docs`` returns no rows. ``block_bytes`` bounds memory and does not affect the result.
    """
    match = F.struct("item_id", "distance", "end_word")
    leaks_df = _find_leaks(docs, benchmark, error_rate, min_words, block_bytes)
    doc_matches_df = leaks_df.groupBy("doc").agg(F.collect_set(match).alias("matches"))
    matches = F.sort_array(F.coalesce("matches", F.array()))
    return (
        keyed_texts(docs)
        .join(doc_matches_df.hint("merge"), "doc", "left")
        .select(
            "doc.doc_id",
            (F.size(matches) > 0).alias("contaminated"),
            F.size(matches).alias("n_matches"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    contaminated_df = materialize(
        _find_leaks(docs, benchmark, error_rate, min_words, _BLOCK_BYTES)
        .select("doc")
        .distinct()
    )
    return (
        keyed_rows(docs)
        .join(broadcast_if_few_rows(contaminated_df), "doc", "left_anti")
        .select("row.*")
    )
