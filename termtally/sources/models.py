"""Model storage as Parquet directories of additive counts.

Each save or batch append writes its own directory followed by a commit marker, so it is atomic, and the cost of an
append is proportional to the batch. Every 8th, 64th, ... commit also compacts the last 8, 64, ... commits, so a model
updated by a long-running stream is still read from only a few directories. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtally.errors import StorageError
from termtally.sources.filesystem import Location
from termtally.sources.tables import conform_to_schema, create_empty_df, read_parquet

log = logging.getLogger(__name__)

_STEPS_PER_SUM = 8
_REPLACES_ALL = 0


class _Step(NamedTuple):
    """A commit. ``summed_from`` is the start of the widest stored range ending at this commit, or ``_REPLACES_ALL``."""

    number: int
    summed_from: int
    name: str


def _last_overwrite_step(steps: list[_Step]) -> int:
    return max(
        (step.number for step in steps if step.summed_from == _REPLACES_ALL), default=0
    )


def with_kind(counts: DataFrame) -> DataFrame:
    """Return a count table as ``kind, label, term, n``, where ``kind`` is ``documents`` or ``term``."""
    kind = F.when(F.col("term").isNull(), "documents").otherwise("term")
    return counts.select(kind.alias("kind"), "label", "term", "n")


class ModelStore:
    """A model directory, partitioned into document counts and term counts that are always committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(
            "kind string, label string, term string, n bigint"
        )

    def batches(self) -> list[str]:
        """Return the names of the commits that make up the current model, oldest first."""
        steps = self._steps()
        return [step.name for step in steps[max(_last_overwrite_step(steps) - 1, 0) :]]

    def save(
        self, counts: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Overwrite the model with a count table. Nothing is committed if ``validate`` raises on the written counts."""
        version = len(self._steps()) + 1
        self._write(with_kind(counts), version, version)
        if validate is not None:
            validate(self._stored(version, version))
        self._mark(_Step(version, _REPLACES_ALL, f"replacement-{version}"))

    def add(self, batch_name: str, counts: DataFrame) -> None:
        """Append a count table, whose counts may be negative. Idempotent: an existing ``batch_name`` is skipped."""
        if batch_name in self.batches():
            log.warning(
                "skipped the batch %r, because %s already holds one of that name",
                batch_name,
                self._path,
            )
            return
        steps = self._steps()
        version, compaction_span = len(steps) + 1, 1
        self._write(with_kind(counts), version, version)
        while version % (compaction_span * _STEPS_PER_SUM) == 0:
            compaction_span *= _STEPS_PER_SUM
        after = max(version - compaction_span, _last_overwrite_step(steps))
        if after + 1 < version:
            self._write(
                self._sum([*steps, _Step(version, version, batch_name)], after),
                after + 1,
                version,
            )
        self._mark(_Step(version, after + 1, batch_name))

    def read(self) -> DataFrame:
        """Return the current ``kind, label, term, n``, excluding counts that cancel out. Empty if nothing is saved."""
        return self._sum(self._steps(), after=0)

    def load(self) -> DataFrame:
        """Return a snapshot of the current count table, unaffected by later commits."""
        if not self._steps():
            raise StorageError(f"no model is saved in {self._path}")
        return self.read().drop("kind")

    def _steps(self) -> list[_Step]:
        entries = Location(self._spark, f"{self._path}/_commits").names()
        markers = (
            entry.split("-", 2) for entry in entries if not entry.startswith(".")
        )
        return [
            _Step(int(version), int(first), unquote(name))
            for version, first, name in markers
        ]

    def _mark(self, step: _Step) -> None:
        marker = f"{step.number:08d}-{step.summed_from:08d}-{quote(step.name, safe='')}"
        Location(self._spark, f"{self._path}/_commits/{marker}").write_text("")

    def _sum(self, steps: list[_Step], after: int) -> DataFrame:
        """Sum the counts of the active commits newer than version ``after``, reading as few directories as possible."""
        dfs, last = [], len(steps)
        while last > after:
            first = steps[last - 1].summed_from
            dfs.append(self._stored(last if first == _REPLACES_ALL else first, last))
            last = first - 1
        if len(dfs) < 2:
            return dfs[0] if dfs else create_empty_df(self._spark, self._schema)
        totals = (
            reduce(DataFrame.union, dfs)
            .groupBy("kind", "label", "term")
            .agg(F.sum("n").alias("n"))
        )
        return totals.filter(F.col("n") != 0)

    def _folder(self, first: int, last: int) -> str:
        return f"{self._path}/{first:08d}-{last:08d}"

    def _stored(self, first: int, last: int) -> DataFrame:
        return read_parquet(
            self._spark, self._folder(first, last), self._schema
        ).select(self._schema.names)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        """Write a commit range. Output from an interrupted attempt was never committed, so it is safe to overwrite."""
        conform_to_schema(df, self._schema).write.mode("overwrite").partitionBy(
            "kind"
        ).parquet(self._folder(first, last))
