"""Test helpers for comparing results, collecting job metrics and creating small inputs."""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-11


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=_RELATIVE_TOLERANCE, abs_tol=_ABSOLUTE_TOLERANCE
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def rows_of(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, with timestamps as naive UTC datetimes."""
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and treating NaNs as equal."""
    actual, expected = (
        sorted(
            (
                rows_of(rows.toArrow())
                if isinstance(rows, DataFrame)
                else map(tuple, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            assert_rows(rows_of(actual), rows_of(expected))
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        np.testing.assert_allclose(
            actual[name],
            expected[name],
            _RELATIVE_TOLERANCE,
            _ABSOLUTE_TOLERANCE,
            err_msg=name,
        )


@dataclass
class JobMetrics:
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect input and shuffle write metrics for all tasks run in the block. Totals are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    store = context.statusStore()
    scheduler = context.dagScheduler()
    first_job = scheduler.numTotalJobs()
    first_stage = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    status_filter = [spark._jvm.org.apache.spark.status.api.v1.StageStatus.COMPLETE]
    stages_desc = store.stageList(status_filter, False, False, no_quantiles, [])
    stages = list(
        takewhile(
            lambda s: s.stageId() >= first_stage,
            map(stages_desc.apply, range(stages_desc.size())),
        )
    )
    # The status store evicts skipped stages first. If it evicted a completed stage, the totals would be too low.
    jobs = map(store.job, range(first_job, scheduler.numTotalJobs()))
    assert len(stages) == sum(job.numCompletedStages() for job in jobs)
    for stage in stages:
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_read += stage.inputBytes()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label string, text string", rows)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files at paths relative to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def snapshot(directory: str | Path) -> dict[Path, bytes]:
    """Return the contents of every file under ``directory``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all text part files in filename order."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def instant(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)
