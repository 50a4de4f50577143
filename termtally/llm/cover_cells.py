"""The top level of a cover tree over all vectors, used to prune candidate pairs before any pairwise comparison.

Centres are chosen from a bounded sample, and each vector is assigned to the *cell* of its nearest centre. Covering
radii are computed over the full dataset, so the bounds are exact regardless of the sample. A vector far from every
centre is assigned to an unbounded outlier cell, so that it does not inflate another cell's radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    build_tree_layout,
    chord_distance,
    unit_vectors,
)
from termtally.llm.rows import bounded_sample
from termtally.llm.tasks import Columns, map_batches

SAMPLE_POINTS = 2048
OUTLIER_CELL = -1

# The centres at this level cover the sample within a distance of 0.5.
_LEVEL = 2
_MAX_RADIUS = 0.75
_POINTS_PER_STEP = 512


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized matrix."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, unit_vectors(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


@dataclass(frozen=True)
class Cells:
    """Unit-length cell ``centres`` and their ``radii``, keyed by dimension. Nearby centres are stored adjacently."""

    centres: dict[int, np.ndarray]
    radii: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, sample_points: int) -> Self:
        """Choose centres from at most ``sample_points`` values of ``vector``, which must be finite and non-zero."""
        sample = bounded_sample(df.select("vector"), None, sample_points).toArrow()
        centres = {}
        for _, points in _group_by_dimension(sample["vector"].combine_chunks()):
            order, levels = build_tree_layout(points)
            centres[points.shape[1]] = points[order[levels <= _LEVEL]]
        return cls(centres)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` of each row's ``vector``, and its ``distance`` from the nearest centre."""
        centres_bc = df.sparkSession.sparkContext.broadcast(self.centres)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in (
                b[i : i + _POINTS_PER_STEP]
                for b in batches
                for i in range(0, len(b), _POINTS_PER_STEP)
            ):
                cells = np.zeros(len(batch), np.int32)
                distances = np.full(len(batch), np.inf)
                for indices, points in _group_by_dimension(batch["vector"]):
                    if points.shape[1] in centres_bc.value:
                        cosines = points @ centres_bc.value[points.shape[1]].T
                        cells[indices], distances[indices] = cosines.argmax(
                            axis=1
                        ), chord_distance(cosines.max(axis=1))
                yield *batch.columns, np.where(
                    distances <= _MAX_RADIUS, cells, OUTLIER_CELL
                ), distances

        fields = [f"{name} {data_type}" for name, data_type in df.dtypes]
        return map_batches(
            df, assign_cells, ", ".join([*fields, "cell int", "distance double"])
        )

    def measured(self, assignments: DataFrame) -> Self:
        """Return a copy with radii computed from the assigned rows. Collects at most one row per centre."""
        radii = {dim: np.zeros(len(centres)) for dim, centres in self.centres.items()}
        radii_df = (
            assignments.filter(F.col("cell") != OUTLIER_CELL)
            .groupBy(F.size("vector"), "cell")
            .max("distance")
        )
        for dim, cell, radius in radii_df.collect():
            radii[dim][cell] = radius
        return replace(self, radii=radii)

    def within_reach(self, points: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the non-outlier cells that may hold a vector with similarity >= ``min_cosine`` to any unit point."""
        dim = points.shape[1]
        if dim not in self.centres:
            return np.empty(0, np.int64)
        lower_bounds = (
            chord_distance((points @ self.centres[dim].T).max(axis=0)) - self.radii[dim]
        )
        return np.flatnonzero(
            lower_bounds <= chord_distance(min_cosine) + ROUNDING_TOLERANCE
        )
