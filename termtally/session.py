"""Spark session configuration for the CLI. The classifier itself works in any session and changes no settings."""

from pyspark.sql import SparkSession

from termtally.joins import MAX_LISTED_KEYS

SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-class aggregations repeat in every iteration and micro-batch. Omit stage ids so their code is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state retains every key seen. RocksDB keeps it on disk and checkpoints only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # IN filters up to this size are pushed down to Parquet per value; larger ones skip pages only by min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_LISTED_KEYS),
    # Each chunk of a remote tree passes explicit file paths, which Spark would otherwise list in up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS`` applied. Master, memory and directories are set at submit time."""
    return SparkSession.builder.appName("termtally").config(map=SETTINGS)
