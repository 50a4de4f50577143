"""Select the top k rows per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, partition_by: str | list[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only its local top ``k``
    rows per group before the shuffle, so a large group is never shuffled to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def latest_per_key(df: DataFrame, keys: list[str], *order_by: str) -> DataFrame:
    """Return the latest row for each key, as determined by the ``order_by`` columns in descending order."""
    return top_k(df, keys, 1, *map(F.desc, order_by)).drop("rank")
