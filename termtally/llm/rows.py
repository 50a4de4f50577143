"""Helpers for keying, sampling, numbering and pairing rows without creating hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.joins import broadcast_if_few_rows
from termtally.sources.scratch import materialize
from termtally.sources.tables import require_columns

DOC_FIELD = "doc struct<doc_id: bigint, digest: bigint>"

_SAMPLING_HASH_RANGE = 1 << 53


def text_or_empty() -> Column:
    """Return the ``text`` column cast to string, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies and orders documents. Its text hash reduces skew when rows share an id."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(doc_id, "text").alias("digest"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc, text``: the document key and full text of each row."""
    require_columns(docs, {"doc_id": None, "text": None})
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc, row``: the document key and all input columns, nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def bounded_sample(df: DataFrame, group_key: Column | None, n_rows: int) -> DataFrame:
    """Take a deterministic, hash-based sample of at most ``n_rows`` distinct rows per group, or overall if ungrouped.

    Rows are prefiltered within their partitions, so the task that ranks a group receives about ``2 * n_rows`` rows.
    """
    hashed = df.select(
        F.struct("*").alias("row"),
        F.lit(group_key).alias("group"),
        F.xxhash64("*").alias("draw"),
    )
    if group_key is None:
        with_counts = hashed.withColumn("count", F.lit(df.count()))
    else:
        with_counts = hashed.join(
            broadcast_if_few_rows(hashed.groupBy("group").count()), "group"
        )
    candidates = with_counts.filter(
        F.pmod("draw", F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * F.col("count")
        < 2 * n_rows + 32
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= n_rows)
        .select("row.*")
    )


def with_part_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``part_offset``: the sum of ``amount`` over rows with a lower ``part``. Only per-part totals are sorted."""
    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return df.join(
        broadcast_if_few_rows(totals.select("part", offset.alias("part_offset"))),
        "part",
    )


def with_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``position``, a zero-based global row number ordered by ``sort_cols`` and computed per range partition."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # monotonically_increasing_id stores the partition id in the upper bits and the row index in the lower 33 bits.
    materialized = materialize(
        sorted_df.withColumn("serial", F.monotonically_increasing_id())
    )
    with_offsets = with_part_offsets(
        materialized.withColumn("part", F.shiftright("serial", 33)), F.lit(1)
    )
    return with_offsets.select(
        *df.columns,
        (F.col("part_offset") + F.col("serial") % (1 << 33)).alias("position"),
    )


def block_pairs(
    blocks: DataFrame, may_match: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return candidate content pairs ``left, right, is_self`` from ``(group, block, summary, content)`` rows.

    Blocks are self-joined within each group using only their compact summaries, with the lower ``block`` on the left
    and self-pairs included. Contents are joined only to pairs that pass ``may_match``. That join is keyed by block, so
    a large group is distributed across many tasks.
    """
    blocks = materialize(blocks).hint("merge")
    left, right = (
        blocks.select("group", "block", "summary").toDF(
            "group", side, f"{side}_summary"
        )
        for side in "ab"
    )
    pairs = left.join(right, "group").filter(F.col("a") <= F.col("b"))
    return (
        pairs.filter(may_match(F.col("a_summary"), F.col("b_summary")))
        .join(blocks.select("block", "content").toDF("a", "left"), "a")
        .join(blocks.select("block", "content").toDF("b", "right"), "b")
        .select("left", "right", (F.col("a") == F.col("b")).alias("is_self"))
    )
