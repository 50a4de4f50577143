"""Plain Parquet tables written in batches. A directory is committed once Spark has written its ``_SUCCESS`` marker."""

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtally.sources.filesystem import Location
from termtally.sources.tables import conform_to_schema, create_empty_df, read_parquet

SUCCESS_MARKER = "_SUCCESS"


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has finished writing the directory."""
    return Location(spark, f"{path}/{SUCCESS_MARKER}").exists()


class BatchTable:
    """A table partitioned by ``batch``. Batches are numbered from 0, and each is written once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return is_write_complete(self.spark, self.folder(batch_id))

    def n_batches(self) -> int:
        n_started = sum(
            name.startswith("batch=")
            for name in Location(self.spark, self.path).names()
        )
        return n_started if n_started == 0 or self.has(n_started - 1) else n_started - 1

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, overwriting any partial output. Return its stored rows."""
        if not self.has(batch_id):
            writer = conform_to_schema(df, self.schema).write.partitionBy(
                *self._partition_by
            )
            writer.mode("overwrite").parquet(self.folder(batch_id))
        return self.rows_of(batch_id)

    def rows_of(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if ``batch_id`` is negative."""
        if batch_id < 0:
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.folder(batch_id), self.schema).select(
            self.schema.names
        )

    def read(self) -> DataFrame:
        """Read all committed batches, including the ``batch`` partition column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        n_batches = self.n_batches()
        if not n_batches:
            return create_empty_df(self.spark, schema)
        return (
            read_parquet(self.spark, self.path, schema)
            .filter(F.col("batch") < n_batches)
            .select(schema.names)
        )


class Snapshots:
    """Versioned full snapshots of a table, each stored in a ``<version>-<name>`` directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def names(self) -> list[str]:
        """Return the names of the committed snapshots, oldest first."""
        entries = Location(self._spark, self._path).names()
        return [
            unquote(entry.partition("-")[2])
            for entry in entries
            if is_write_complete(self._spark, f"{self._path}/{entry}")
        ]

    def add(self, name: str, df: DataFrame) -> None:
        """Write the next snapshot, unless one with this name already exists."""
        names = self.names()
        if name not in names:
            conform_to_schema(df, self._schema).write.mode("overwrite").parquet(
                self._folder(len(names), name)
            )

    def newest(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self._last_of(self.names())

    def around(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot preceding ``name`` and the named snapshot itself."""
        names = self.names()
        previous_names = names[: names.index(name)]
        return self._last_of(previous_names), self._last_of([*previous_names, name])

    def _folder(self, version: int, name: str) -> str:
        return f"{self._path}/{version:06d}-{quote(name, safe='')}"

    def _last_of(self, names: list[str]) -> DataFrame:
        if not names:
            return create_empty_df(self._spark, self._schema)
        return read_parquet(
            self._spark, self._folder(len(names) - 1, names[-1]), self._schema
        )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Merge ``updates_df`` into ``target_df`` on ``key``, replacing matched rows and inserting new ones."""
    return target_df.join(updates_df, key, "left_anti").unionByName(updates_df)
