"""Per-class statistics: the only part of a model collected to the driver, and always subject to a size check."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.functions.numeric import constant
from termtally.sources.tables import create_literal_df

# A document's scores are stored in one row, so the class count must be small relative to the document and term counts.
MAX_CLASSES = 100_000

CLASS_STAT_COLUMNS = ("n_docs", "n_tokens", "vocab_size", "term_bytes")


def collect_per_class(df: DataFrame, limit: int = MAX_CLASSES) -> list[Row]:
    """Collect a DataFrame expected to have about one row per class, raising an error if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidInputError(
            f"more than {limit} classes: is the label column the right one?"
        )
    return rows


def summarize_class_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a count table into ``n_docs, n_tokens, vocab_size, term_bytes`` per class. All four are additive."""
    is_term = F.col("term").isNotNull()
    n = F.col("n").cast("double")
    return counts.groupBy(*by, "label").agg(
        F.sum(F.when(is_term, 0.0).otherwise(n)).alias("n_docs"),
        F.sum(F.when(is_term, n).otherwise(0.0)).alias("n_tokens"),
        F.count("term").alias("vocab_size"),
        F.sum(F.coalesce(F.octet_length("term"), F.lit(0))).alias("term_bytes"),
    )


@dataclass(frozen=True)
class ClassStats:
    """Statistics for one class of one model. ``share`` is the fraction of the model's documents in this class."""

    label: str
    n_docs: float
    n_tokens: float
    vocab_size: int
    term_bytes: int
    share: float
    version: str | None = None

    @property
    def is_candidate(self) -> bool:
        """Whether the class has both documents and terms, which are required for its prior and likelihoods."""
        return self.n_docs > 0 and self.vocab_size > 0

    @property
    def log_prior(self) -> float:
        return math.log(self.share)

    @property
    def denominator(self) -> float:
        """The likelihood denominator, with add-one smoothing over the class's own vocabulary."""
        return self.n_tokens + self.vocab_size

    @property
    def log_unseen(self) -> float:
        return -math.log(self.denominator)


@dataclass(frozen=True)
class Classes:
    """Class statistics for one model, or for several keyed by ``version``. Limited to ``MAX_CLASSES`` entries."""

    stats: Sequence[ClassStats]

    @classmethod
    def collect(cls, summary: DataFrame) -> Self:
        """Collect class statistics from the output of :func:`summarize_class_counts`."""
        version = F.col("version") if "version" in summary.columns else F.lit(None)
        rows = collect_per_class(summary.withColumn("version", version.cast("string")))
        total_docs = defaultdict(float)
        for row in rows:
            total_docs[row.version] += row.n_docs
        return cls(
            [
                ClassStats(
                    **row.asDict(), share=row.n_docs / (total_docs[row.version] or 1)
                )
                for row in rows
            ]
        )

    @cached_property
    def candidates(self) -> list[ClassStats]:
        """The classes that can be predicted, sorted by label."""
        return sorted(
            (stats for stats in self.stats if stats.is_candidate),
            key=lambda stats: stats.label,
        )

    @cached_property
    def labels(self) -> list[str]:
        """The candidate labels in Spark's string sort order. A label's position is its index in score arrays."""
        return sorted({stats.label for stats in self.candidates})

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its class's ``n_docs`` and ``n_tokens``. For unversioned models only."""
        records = [
            {"label": c.label, "n_docs": c.n_docs, "n_tokens": c.n_tokens}
            for c in self.stats
        ]
        stats_array = constant(
            records, "array<struct<label string, n_docs double, n_tokens double>>"
        )
        return df.join(
            F.broadcast(create_literal_df(df.sparkSession, F.inline(stats_array))),
            "label",
        )

    def vector(self, value_fn: Callable[[ClassStats], float]) -> Column:
        """Return an array column with one value per candidate label.

        For versioned models, values come from the row's ``version`` and are null for classes missing from it.
        """
        by_version = defaultdict(dict)
        for stats in self.candidates:
            by_version[stats.version][stats.label] = value_fn(stats)
        arrays = {
            version: [values.get(label) for label in self.labels]
            for version, values in by_version.items()
        }
        if set(arrays) <= {None}:
            return constant(arrays.get(None, []), "array<double>")
        return constant(arrays, "map<string, array<double>>")[
            F.col("version").cast("string")
        ]

    def total(self, value_fn: Callable[[ClassStats], float]) -> Column:
        """Sum a count over all classes in the row's ``version``."""
        totals = defaultdict(int)
        for stats in self.stats:
            totals[stats.version] += int(value_fn(stats))
        return F.coalesce(
            constant(totals, "map<string, bigint>")[F.col("version").cast("string")],
            F.lit(0),
        )
