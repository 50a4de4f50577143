"""A directory tree on a mounted file system, listed and read directly by the executors.

Spark's ``binaryFile`` source is unsuitable: it drops empty files (which count as training documents), skips hidden
files (which validation reports) and holds the entire listing in one process.
"""

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.paths import is_hidden
from termtally.functions.text import is_packed
from termtally.sources import local_files
from termtally.sources.file_sets import FileSet
from termtally.sources.filesystem import Location
from termtally.sources.scratch import materialize
from termtally.sources.tables import create_literal_df

cloudpickle.register_pickle_by_value(local_files)

_ENTRIES_PER_WALK = 100_000
_FILES_PER_TASK = 2000
_CONTENTS_SCHEMA = "path string, content binary"


class MountedTree(FileSet):
    """All files under a folder mounted on every executor, listed at construction. Paths are relative to the folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries_per_walk: int = _ENTRIES_PER_WALK,
    ):
        self._root = Location(spark, folder).path()
        self._split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        parallelism = spark.sparkContext.defaultParallelism
        walk = partial(local_files.walk, self._root, entries_per_walk)
        pending = create_literal_df(spark, F.lit("").alias("path"))
        n_pending = 1
        file_dfs, n_files, n_bytes = [], 0, 0
        while n_pending:
            entries = materialize(
                pending.mapInArrow(
                    walk, "path string, is_folder boolean, n_bytes bigint"
                )
            )
            n_pending, n_entries, size = entries.agg(
                F.count_if("is_folder"), F.count("*"), F.sum("n_bytes")
            ).first()
            n_files = n_files + n_entries - n_pending
            n_bytes = n_bytes + (size or 0)
            file_dfs.append(entries.filter(~F.col("is_folder")))
            pending = (
                entries.filter("is_folder")
                .select("path")
                .repartition(min(parallelism, n_pending + 1), "path")
            )
        listing = reduce(DataFrame.union, file_dfs)
        self._files = listing.filter(~is_hidden("path"))
        self._n_files, self._n_splits = n_files, n_bytes // self._split_bytes
        self._min_tasks = max(min(parallelism, n_files + 1), n_files // _FILES_PER_TASK)
        self.paths = self._files.select("path")
        self.hidden_paths = listing.filter(is_hidden("path")).select("path")

    def contents(self) -> DataFrame:
        return self._read(
            n_bytes=-1, n_tasks=max(self._min_tasks, min(self._n_splits, self._n_files))
        )

    def readable(self) -> DataFrame:
        return self._read(n_bytes=0, n_tasks=self._min_tasks).select("path")

    def passages(self) -> DataFrame:
        """A plain file is read in ranges of ``spark.sql.files.maxPartitionBytes``, which go to different tasks."""
        size = F.when(is_packed("path"), 0).otherwise(F.col("n_bytes"))
        starts = F.sequence(
            F.lit(0),
            F.greatest(size - 1, F.lit(0)),
            F.lit(self._split_bytes).cast("bigint"),
        )
        end = F.col("start") + self._split_bytes
        ranges = self._files.withColumn("start", F.explode(starts)).select(
            "path",
            is_packed("path").alias("is_packed"),
            "start",
            F.when(end < size, end).alias("end"),
        )
        repartitioned = ranges.repartition(
            max(self._min_tasks, self._n_splits), "path", "start"
        )
        contents = repartitioned.mapInArrow(
            partial(local_files.read_ranges, self._root), _CONTENTS_SCHEMA
        )
        return contents.select(
            "path", F.make_valid_utf8(F.col("content").cast("string")).alias("text")
        )

    def _read(self, n_bytes: int, n_tasks: int) -> DataFrame:
        read_files = partial(local_files.read_files, self._root, n_bytes)
        return self.paths.repartition(n_tasks, "path").mapInArrow(
            read_files, _CONTENTS_SCHEMA
        )
