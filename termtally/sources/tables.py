"""Helpers for reading, validating and overwriting Parquet tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from termtally.errors import InvalidInputError
from termtally.sources.filesystem import Location, replacing

log = logging.getLogger(__name__)

FILES_PER_BATCH_SETTING = "spark.termtally.filesPerBatch"

_DEFAULT_FILES_PER_BATCH = 1000
_PARQUET_MAGIC = b"PAR1"

# Spark does not create input splits smaller than this, so a small file uses few cores.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 128 << 10


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literal columns. It has one row unless a column is a generator such as ``explode``."""
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(
        spark, *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    ).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or the first file in a folder, has the Parquet magic bytes, regardless of extension."""
    file = Location(spark, path).first_file()
    return (
        file is not None
        and Location(spark, file).read_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def require_stored_columns(
    spark: SparkSession, path: str, schema: StructType | str
) -> None:
    """Check that a stored table has every column in ``schema``, since Spark would read missing columns as null."""
    if not is_parquet(spark, path):
        raise InvalidInputError(f"{path} is not a Parquet table")
    column_names = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).names
    require_columns(read_parquet(spark, path), dict.fromkeys(column_names))


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` from an externally produced table, failing if any are missing."""
    require_stored_columns(spark, path, schema)
    return read_parquet(spark, path, schema)


def repartition_if_small(
    df: DataFrame, path: str, key: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``df`` across the cores if ``path`` is a single small file. Otherwise return it without a shuffle.

    Partitioning by a unique ``key`` lets a later aggregation on that key skip its shuffle.
    """
    location = Location(df.sparkSession, path)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = location.size() if location.is_file() else 0
    if 2 * _MIN_PARTITION_BYTES <= n_bytes < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(min(parallelism, n_bytes // _MIN_PARTITION_BYTES), *key)
    return df


def read_texts(
    spark: SparkSession, path: str, schema: str | None = None, key: Sequence[str] = ()
) -> DataFrame:
    """Read a table of texts, repartitioning it if small because tokenizing costs far more than reading."""
    return repartition_if_small(read_parquet(spark, path, schema), path, key)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in bounded micro-batches."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH)
    )
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder or single file as a stream. Existing data must have the columns of ``schema``."""
    location = Location(spark, path)
    if location.first_file() is None:
        log.warning("%s holds no files yet, so their columns cannot be checked", path)
    else:
        require_stored_columns(spark, path, schema)
    if location.is_file():
        # File streams only accept folders and globs, so use a glob that matches just this file.
        folder, _, name = location.absolute().rpartition("/")
        path = f"{folder}/{{{name}}}"
    return stream_reader(spark).schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, kind: str) -> DataFrame:
    """Write ``df``, overwriting any previous output of the same ``kind``, and return the written table."""
    with replacing(df, path, kind):
        df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def require_columns(df: DataFrame, expected: dict[str, str | None]) -> None:
    """Check that the named columns exist with the given types; ``None`` accepts any type."""
    actual = dict(df.dtypes)
    for name, data_type in expected.items():
        if name not in actual:
            raise InvalidInputError(
                f"column {name!r} is missing; the table has {', '.join(actual)}"
            )
        if data_type not in (None, actual[name]):
            raise InvalidInputError(
                f"column {name!r} must be {data_type}, not {actual[name]}"
            )
