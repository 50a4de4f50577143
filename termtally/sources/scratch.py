"""Scratch storage for intermediate results, in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from termtally.errors import StorageError


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="termtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _checkpoint_root(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results that are read more than once."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()
