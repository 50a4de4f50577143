"""Utilities for running NumPy code in Spark tasks over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from termtally.sources.filesystem import Location
from termtally.sources.scratch import new_scratch_path

# The columns of an output batch in schema order, each an Arrow array, a NumPy array or a list.
type Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Arrow reuses buffers of up to 4 MiB. For Spark's much larger batches, it maps and zeroes new memory every time.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000

_ARCHIVE_NAME = "termtally-tasks.zip"
_ROW_OVERHEAD_BYTES = 64


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. If it runs from an archive, it was already shipped with the job."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    Location(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the package and cap the Arrow batch size, unless the session already configures one."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _as_array(
    values: pa.Array | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def _repair_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD, since Spark does not validate its strings."""
    try:
        batch["text"].validate(full=True)
    except pa.ArrowInvalid:
        texts = [
            raw and raw.decode(errors="replace")
            for raw in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            pa.array(texts, batch["text"].type),
        )
    return batch


def text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``n_bytes`` of ``text``, repairing invalid UTF-8."""
    for batch in map(_repair_utf8, batches):
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[row_slice] for row_slice in bounded_slices(sizes, n_bytes))


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches and return a DataFrame with the given ``schema``."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(
                list(map(_as_array, columns, arrow_schema.types)), schema=arrow_schema
            )

    return rows.mapInArrow(map_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches with about ``n_bytes`` of ``text`` each."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, n_bytes):
            yield from function(batch)

    return map_batches(rows, transform, schema)


def map_groups(
    rows: DataFrame,
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    n_rows: int,
) -> DataFrame:
    """Apply ``function`` to sorted batches of about ``n_rows`` rows, never splitting a group keyed by ``order[0]``.

    The key must be an integer column, and the caller must bound the group sizes. Unlike a grouped map, each call
    receives many groups.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= n_rows:
                combined = pa.concat_batches(pending)
                keys = combined[order[0]].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                if last_group_start:
                    yield from function(combined[:last_group_start])
                pending = [combined[last_group_start:]]
        if pending:
            yield from function(pa.concat_batches(pending))

    return map_batches(
        rows.repartition(order[0]).sortWithinPartitions(*order), transform, schema
    )


def text_column(
    spark: SparkSession,
    function: Callable[[pa.RecordBatch], Sequence],
    data_type: str,
    **inputs: Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF to size-bounded batches of ``inputs``, which must include ``text``."""
    _prepare_session(spark)
    names = list(inputs)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(*columns: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch(list(columns), names=names)])
        return pa.chunked_array(
            [_as_array(function(rows), arrow_type) for rows in slices], arrow_type
        ).combine_chunks()

    return F.arrow_udf(compute, spark_type)(*inputs.values())
