"""Base classes for the streaming jobs.

Late and duplicate rows can arrive with unbounded delay, so no job uses a watermark. Per-key state is kept in Spark's
state store, and output is appended to plain Parquet tables by micro-batch ID. The cost of a batch therefore does not
grow over the life of the job, and batches replayed after a restart are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termtally.sources.batches import SUCCESS_MARKER, BatchTable, is_write_complete
from termtally.sources.filesystem import Location
from termtally.sources.tables import conform_to_schema, stream_reader

_MAX_TASKS_PER_SPLIT = 16
_POLL_INTERVAL_SECONDS = 1
_CHECKPOINT_LOGS = ("offsets", "commits", "state")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a batch if it has so few input splits that tokenization would leave most cores idle."""
    n_splits = rows.rdd.getNumPartitions()
    n_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        _MAX_TASKS_PER_SPLIT * n_splits,
    )
    return rows.repartition(n_tasks) if n_tasks > 2 * n_splits else rows


def _has_only_temp_offsets(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a query was stopped while writing its first offsets, leaving only a temporary file."""
    offsets, commits, state = (
        Location(spark, f"{checkpoint}/{log}").names() for log in _CHECKPOINT_LOGS
    )
    return (
        bool(offsets)
        and all(name.startswith(".") for name in offsets)
        and not commits
        and not state
    )


class StreamJob(ABC):
    """A streaming job whose tables and checkpoints share one folder, so they are retained or deleted together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        for writer in self._writers(stream):
            writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def start(self, stream: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start or resume the job's queries with the given trigger ``interval``, such as ``"1 minute"``."""
        return [
            writer.trigger(processingTime=interval).start()
            for writer in self._writers(stream)
        ]

    def follow(self, stream: DataFrame, interval: str) -> None:
        """Run until one of the job's queries is stopped or fails, and then stop the others."""
        queries = self.start(stream, interval)
        try:
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                continue
        finally:
            for query in queries:
                query.stop()

    def _checkpoint(self, name: str) -> str:
        """Return a query's checkpoint location, skipping any aborted before the first batch, which Spark rejects."""
        folders = (
            f"{self.folder}/{name}" + (f"-{attempt}" if attempt else "")
            for attempt in count()
        )
        return next(
            folder
            for folder in folders
            if not _has_only_temp_offsets(self.spark, folder)
        )

    def _writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        writer = stream.writeStream.foreachBatch(self.process)
        yield writer.option("checkpointLocation", self._checkpoint("_checkpoint"))


class StatefulJob(StreamJob):
    """Two chained queries: the first pre-aggregates each batch, and the second maintains state and writes ``updates``.

    Spark disables adaptive query execution (AQE) for stateful queries. The first query is stateless, so its joins can
    handle skewed terms. It emits one compact row per key, keeping raw text and bursts of duplicates out of the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        condensed_schema: str,
        updates_schema: str,
    ):
        super().__init__(spark, folder)
        self._condensed = BatchTable(spark, f"{folder}/condensed", condensed_schema)
        self.updates = BatchTable(spark, f"{folder}/updates", updates_schema)

    @abstractmethod
    def condense(self, rows: DataFrame) -> DataFrame:
        """Pre-aggregate one input micro-batch by key."""

    @abstractmethod
    def accumulate(self, condensed: DataFrame) -> DataFrame:
        """Build the stateful stream over the pre-aggregated rows. It runs in update mode."""

    def finish(self, changes: DataFrame) -> DataFrame:
        """Convert a micro-batch of the stateful stream to ``updates`` rows. ``changes`` may be read only once."""
        return changes

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Update downstream tables from a stored batch. Must be idempotent."""

    def process(self, rows: DataFrame, batch_id: int) -> None:
        # The second query picks up every new file, so stage the batch and move its files only once it is fully written.
        staging = f"{self.folder}/_staging/{batch_id}"
        folder = self._condensed.folder(batch_id)
        if self._condensed.has(batch_id):
            return
        if not is_write_complete(self.spark, staging):
            conform_to_schema(self.condense(rows), self._condensed.schema).write.mode(
                "overwrite"
            ).parquet(staging)
        part_files = [
            name
            for name in Location(self.spark, staging).names()
            if name.startswith("part-")
        ]
        Location(self.spark, folder).make_folder()
        for name in (*part_files, SUCCESS_MARKER):
            Location(self.spark, f"{staging}/{name}").move_to(f"{folder}/{name}")

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        if self.updates.has(batch_id):
            # State is only updated when the batch is consumed, so force evaluation with a no-op write.
            changes.write.format("noop").mode("append").save()
        self.publish(self.updates.add(batch_id, self.finish(changes)), batch_id)

    def _writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        yield from super()._writers(stream)
        Location(self.spark, self._condensed.path).make_folder()
        reader = (
            stream_reader(self.spark)
            .schema(self._condensed.schema)
            .option("recursiveFileLookup", True)
        )
        writer = self.accumulate(
            reader.parquet(self._condensed.path)
        ).writeStream.outputMode("update")
        yield writer.foreachBatch(self._store).option(
            "checkpointLocation", self._checkpoint("_state")
        )
