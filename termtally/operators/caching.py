"""Cached document tables for iterative jobs.

Documents are tokenized and shuffled once, then cached, partitioned and sorted by ``doc_id``. Scoring them and joining
the scores back then requires no further shuffle of the text. A checkpoint would lose that partitioning information;
lost cache partitions are recomputed from lineage.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.documents import tokenize

_SPARE_PARTITIONS_FACTOR = 3


def _choose_partition_count(df: DataFrame) -> int:
    """Choose the number of partitions for the cache.

    Adaptive query execution does not coalesce cached partitions, so tiny ones add task overhead to every iteration.
    """
    spark = df.sparkSession
    min_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min_partitions
        if _SPARE_PARTITIONS_FACTOR * min_partitions < shuffle_partitions
        else shuffle_partitions
    )


@contextmanager
def _cached_by_id(docs: DataFrame, n_partitions: int) -> Iterator[DataFrame]:
    cached = (
        docs.repartition(n_partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .persist()
    )
    try:
        # Downstream query plans only see the partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def cached_documents(texts: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the ``doc_id, tokens`` table within a ``with`` block, deduplicating map-side before the shuffle."""
    deduplicated = texts.select("doc_id", "text").dropDuplicates(["doc_id"])
    return _cached_by_id(
        tokenize(deduplicated, "doc_id"), _choose_partition_count(texts)
    )


def cached_term_sets(docs: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache ``docs`` within a ``with`` block, deduplicating each document's terms. ``doc_id`` must be unique."""
    return _cached_by_id(
        docs.withColumn("tokens", F.array_distinct("tokens")),
        _choose_partition_count(docs),
    )
