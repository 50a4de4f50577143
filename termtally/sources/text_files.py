"""Read folders of text files as lines, and write DataFrames as text in a given layout.

Readers also accept a Parquet table of lines in place of a folder.
"""

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from termtally.functions.paths import percent_decode, relative_path
from termtally.joins import broadcast_if_few_rows
from termtally.sources import schemas
from termtally.sources.filesystem import Location, replacing
from termtally.sources.layouts import Layout
from termtally.sources.quarantine import ValidationResult
from termtally.sources.scratch import materialize
from termtally.sources.tables import (
    is_parquet,
    read_validated,
    stream_parquet,
    stream_reader,
)


def _is_table(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or is_parquet(spark, path)


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    ).text(folder)


def _with_file_names(df: DataFrame, folder: str) -> DataFrame:
    location = Location(df.sparkSession, folder)
    root = location.path().rpartition("/")[0] if location.is_file() else location.path()
    file_name = relative_path("_metadata.file_path", root)
    return df.select(
        file_name.alias("file_name"), F.make_valid_utf8("value").alias("line")
    )


def _with_run_names(lines: DataFrame, folder: str) -> DataFrame:
    segments = F.split("file_name", "/", 2)
    subfolder = F.get(segments, 0)
    run_name = (
        F.when(
            F.size(segments) == 1,
            Location(lines.sparkSession, folder).absolute().rpartition("/")[2],
        )
        .when(
            subfolder.startswith("run_name="),
            percent_decode(F.get(F.split(subfolder, "=", 2), 1)),
        )
        .otherwise(subfolder)
    )
    return lines.select(
        run_name.alias("run_name"),
        F.element_at(segments, -1).alias("file_name"),
        "line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all non-hidden files as ``file_name, line``. File names are relative to the folder."""
    if _is_table(spark, folder):
        return read_validated(spark, folder, schemas.TEXT_LINES)
    return _with_file_names(_scan(spark.read, folder), folder)


def read_run_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``run_name, file_name, line`` from one subfolder per run, named ``<run>`` or ``run_name=<run>``.

    Top-level files are assigned to a run named after the folder.
    """
    if _is_table(spark, folder):
        return read_validated(spark, folder, schemas.RUN_LINES)
    return _with_run_names(read_lines(spark, folder), folder)


def stream_run_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of :func:`read_run_lines`, picking up new files as they arrive."""
    if _is_table(spark, folder):
        return stream_parquet(spark, folder, schemas.RUN_LINES)
    return _with_run_names(
        _with_file_names(_scan(stream_reader(spark), folder), folder), folder
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``line_no, line``, numbering lines from 1 across all files in name order.

    Each input split is numbered independently. Only the line counts, one row per split, go through a single partition.
    """
    split_key = ["file_path", "file_block_start"]
    df = materialize(
        _scan(spark.read, folder).select(
            *(f"_metadata.{name}" for name in split_key),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    split_stats = df.groupBy(split_key).agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.orderBy(F.length("file_path"), *split_key)
    )
    offsets = split_stats.select(
        *split_key, (cumulative_lines - F.col("last_serial")).alias("shift")
    )
    line_no = F.col("serial") + F.col("shift")
    return df.join(broadcast_if_few_rows(offsets), split_key).select(
        line_no.alias("line_no"), F.col("value").alias("line")
    )


def write_lines(
    df: DataFrame,
    layout: Layout,
    folder: str,
    sort: bool = False,
    single_file: bool = False,
) -> None:
    """Write one line per row, overwriting previous output in ``layout``. Rows it cannot represent are quarantined.

    ``sort`` orders the lines by key across the files in name order, and scales like any range partitioning.
    ``single_file`` also sorts, but writes through a single task. Use it for consumers that can only read one file.
    """
    output_df = df
    if single_file:
        output_df = df.repartition(1).sortWithinPartitions(layout.sort_key())
    elif sort:
        output_df = df.orderBy(layout.sort_key())
    is_valid = layout.can_hold()
    observation = Observation()
    lines = (
        output_df.observe(observation, F.count_if(~is_valid).alias("n_unfit"))
        .filter(is_valid)
        .select(layout.line())
    )
    with replacing(df, folder, layout.kind):
        lines.write.mode("overwrite").text(folder)
    if observation.get["n_unfit"]:
        ValidationResult.split(df, is_valid, "unwritable_names").quarantine(folder)
