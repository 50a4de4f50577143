"""Join helpers that broadcast a DataFrame only after checking its size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 1000

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_KEY_BYTES = 32 << 20
_MAX_LISTED_FILES = 50_000
_KEY_OVERHEAD_BYTES = 32


def broadcast_if_few_rows(df: DataFrame, limit: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most ``limit`` rows; otherwise return it as is for a shuffle join."""
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def key_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the size in bytes of a hash table built on these columns."""
    return F.coalesce(
        F.sum(F.octet_length(F.concat_ws("", *columns)) + _KEY_OVERHEAD_BYTES), F.lit(0)
    )


def broadcast_if_small(keys: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast the join keys if ``n_bytes``, an upper bound on their :func:`key_bytes` size, is within the limit."""
    return F.broadcast(keys) if n_bytes <= _MAX_BROADCAST_KEY_BYTES else keys


class KeyMatcher:
    """Semi-joins a large table against a set of keys, broadcasting small key sets to avoid shuffling the table."""

    def __init__(self, keys: DataFrame):
        first_key = F.col(keys.columns[0])
        aggregates = (
            F.min(first_key),
            F.max(first_key),
            F.approx_count_distinct(first_key),
            key_bytes(*keys.columns),
        )
        min_key, max_key, n_distinct, n_bytes = keys.agg(*aggregates).first()
        self.is_broadcast = n_bytes <= _MAX_BROADCAST_KEY_BYTES
        self._keys = F.broadcast(keys) if self.is_broadcast else keys.distinct()
        self._may_match = first_key.between(min_key, max_key)
        if n_distinct <= MAX_LISTED_KEYS:
            distinct_keys = (
                keys.select(first_key).distinct().limit(MAX_LISTED_KEYS + 1).collect()
            )
            if len(distinct_keys) <= MAX_LISTED_KEYS:
                self._may_match = first_key.isin(
                    [value for (value,) in distinct_keys if value is not None]
                )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys.

        A filter on the first key column is pushed down to prune the scan: an IN list for few values, else a range.
        """
        return df.filter(self._may_match).join(
            self._keys, self._keys.columns, "left_semi"
        )

    def matching_wide(self, table: DataFrame) -> DataFrame:
        """Return the matching rows of a wide file-backed table, scanning its key columns first to prune files."""
        file_col = F.col("_metadata.file_name")
        matched_files_df = (
            self.matching(table.withColumn("file", file_col)).select("file").distinct()
        )
        files = [
            name for (name,) in matched_files_df.limit(_MAX_LISTED_FILES + 1).collect()
        ]
        return self.matching(
            table.filter(file_col.isin(files))
            if len(files) <= _MAX_LISTED_FILES
            else table
        )
