"""Partition texts by class so that per-task partial counts need little further aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import constant
from termtally.operators.classes import collect_per_class
from termtally.sources.tables import create_literal_df

# A task that aggregates without a shuffle holds both partial and final sums, so give it half an input partition.
_PARTS_PER_PARTITION = 2


def partition_by_class(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return labelled texts as ``part, label, text``, partitioned by ``part``, along with the partition count.

    Classes are assigned contiguous byte ranges, which are split into equal-sized partitions. Each partition holds few
    classes and a large class spans many partitions. Grouping by ``part`` then requires no shuffle.
    """
    spark = texts.sparkSession
    texts = texts.select("label", "text", F.spark_partition_id().alias("origin"))
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    byte_ranges = []
    total_bytes = 0
    n_partitions = spark.sparkContext.defaultParallelism
    class_sizes = collect_per_class(
        texts.groupBy("label").agg(F.sum(text_bytes), F.max("origin"))
    )
    for label, n_bytes, max_partition_id in sorted(class_sizes):
        byte_ranges.append({"label": label, "start": total_bytes, "n_bytes": n_bytes})
        total_bytes += n_bytes
        n_partitions = max(n_partitions, _PARTS_PER_PARTITION * (max_partition_id + 1))

    ranges_df = create_literal_df(
        spark,
        F.inline(
            constant(
                byte_ranges, "array<struct<label string, start bigint, n_bytes bigint>>"
            )
        ),
    )
    # Salt the hash with the source partition ID so that heavily duplicated texts do not skew one partition.
    byte_offset = F.col("start") + F.pmod(F.xxhash64("text", "origin"), "n_bytes")
    partition_id = (byte_offset / (total_bytes // n_partitions + 1)).cast("int")
    assigned = texts.join(F.broadcast(ranges_df), "label", "left").select(
        partition_id.alias("part"), "label", "text"
    )
    return assigned.repartitionById(n_partitions, "part"), n_partitions
