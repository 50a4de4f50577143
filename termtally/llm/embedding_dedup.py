"""Exact detection of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are collapsed into one weighted point. The points of each label are sorted by their cell in a top
level shared by all trees (see :mod:`termtally.llm.cover_cells`) and split into blocks, with one cover tree per block.
Before any tree is shuffled, it is paired with the trees that contain a cell within its search radius. Tasks process
square tiles of these pairs, so a tree is shuffled once for several pairs. They return counts and a spanning forest
rather than the matching pairs themselves.

Pruning effectiveness depends on the data. As with any exact method, the bounds are ineffective on vectors spread evenly
across many dimensions, and the cost is then quadratic in the number of points per label.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.components import propagate_component_min, contract_to_stars
from termtally.llm.cover_cells import SAMPLE_POINTS, Cells
from termtally.llm.cover_tree import (
    CoverTree,
    Ranges,
    build_tree_layout,
    find_linked_ranges,
    unit_vectors,
)
from termtally.llm.rows import with_position
from termtally.llm.tasks import Columns, map_batches, map_groups
from termtally.sources.scratch import materialize
from termtally.sources.tables import require_columns

MIN_COSINE = 0.93

_TREE_SIZE = 2048
_TREES_PER_TILE_SIDE = 4
_ORDERING_COMPONENTS = 32
_TREES_SCHEMA = """
    group string, tree bigint, reached array<int>,
    content struct<nodes: array<bigint>, weights: array<bigint>, levels: array<tinyint>, points: binary>
"""


def _build_trees(points: DataFrame, cells: Cells, min_cosine: float) -> DataFrame:
    broadcast_cells = points.sparkSession.sparkContext.broadcast(cells)

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group, tree, members in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            nodes, weights, member_cells, vectors = members.values.flatten()
            normalized = unit_vectors(
                vectors.flatten().to_numpy().reshape(len(nodes), -1)
            )
            reachable_cells = np.union1d(
                member_cells, broadcast_cells.value.within_reach(normalized, min_cosine)
            )
            order, levels = build_tree_layout(normalized)
            content = (
                nodes.to_numpy()[order],
                weights.to_numpy()[order],
                levels,
                normalized[order].tobytes(),
            )
            yield [group.as_py()], [tree.as_py()], [reachable_cells.tolist()], [content]

    members = F.sort_array(F.collect_list(F.struct("node", "weight", "cell", "vector")))
    return materialize(
        map_batches(
            points.groupBy("group", "tree").agg(members),
            build_partition_trees,
            _TREES_SCHEMA,
        )
    )


def _build_tiles(points: DataFrame, trees: DataFrame) -> DataFrame:
    """Return ``tile, group, tree, partners, content`` for each tree in each tile.

    ``partners`` lists the trees to compare against, which have the same or a higher id. A cell's points lie in
    consecutive trees, so each tree's pairs can be generated from a few ranges.
    """
    cell_spans = points.groupBy("group", "cell").agg(
        F.min("tree").alias("first"), F.max("tree").alias("last")
    )
    partner_ranges = (
        trees.select("group", "tree", F.explode("reached").alias("cell"))
        .join(cell_spans.hint("merge"), ["group", "cell"])
        .filter(F.col("last") >= F.col("tree"))
        .select("group", "tree", F.greatest("first", "tree").alias("first"), "last")
        .distinct()
    )
    pairs = partner_ranges.withColumn("partner", F.explode(F.sequence("first", "last")))
    tile = F.xxhash64(
        "group",
        *(F.floor(F.col(side) / _TREES_PER_TILE_SIDE) for side in ("tree", "partner"))
    )
    sides = F.stack(F.lit(2), "tree", "partner", "partner", F.lit(None)).alias(
        "tree", "partner"
    )
    grouped_trees = pairs.select(tile.alias("tile"), "group", sides).groupBy(
        "tile", "group", "tree"
    )
    tile_trees = grouped_trees.agg(F.collect_set("partner").alias("partners"))
    return tile_trees.join(trees.drop("reached").hint("merge"), ["group", "tree"])


class _TraversalState:
    """One tree of a pair, with the link counts and connectivity accumulated for its points during traversal."""

    def __init__(self, content: pa.StructScalar):
        self.nodes, weights, levels = (
            content[name].values.to_numpy() for name in ("nodes", "weights", "levels")
        )
        self.tree = CoverTree(
            np.frombuffer(content["points"].as_buffer()).reshape(len(levels), -1),
            levels,
        )
        self._weights_before = np.concatenate([[0], np.cumsum(weights)])
        # Both are difference arrays, so a range update only touches its two endpoints.
        self._partners, self._joins = np.zeros((2, len(levels) + 1), np.int64)

    def weights(self, ranges: Ranges) -> np.ndarray:
        return self._weights_before[ranges.ends] - self._weights_before[ranges.starts]

    def link(self, ranges: Ranges, n_partners: np.ndarray) -> None:
        """Add ``n_partners`` to the link count of every point in each range, and mark its points as connected."""
        for diff_array, start_offset, increment in (
            (self._partners, 0, n_partners),
            (self._joins, 1, 1),
        ):
            np.add.at(diff_array, ranges.starts + start_offset, increment)
            np.subtract.at(diff_array, ranges.ends, increment)

    def chains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges between consecutive points of all linked ranges."""
        linked_idx = np.flatnonzero(np.cumsum(self._joins))
        return self.nodes[linked_idx], self.nodes[linked_idx - 1]

    def partner_rows(self) -> Columns:
        n_partners = np.cumsum(self._partners[:-1])
        nodes = self.nodes[n_partners > 0]
        return nodes, nodes, n_partners[n_partners > 0]


def _traverse_pair(
    left: _TraversalState, right: _TraversalState, min_cosine: float
) -> Iterator[Columns]:
    """Yield spanning-forest edges and per-point counts of linked rows, as ``node, root, n_partners``."""
    edges = []
    for left_ranges, right_ranges in find_linked_ranges(
        left.tree, right.tree, min_cosine
    ):
        left.link(left_ranges, right.weights(right_ranges))
        right.link(right_ranges, left.weights(left_ranges))
        edges.append(
            contract_to_stars(
                left.nodes[left_ranges.starts], right.nodes[right_ranges.starts]
            )
        )
    nodes, roots = contract_to_stars(
        *map(np.concatenate, zip(*edges, left.chains(), right.chains()))
    )
    yield nodes, roots, np.zeros(len(nodes), np.int64)
    yield left.partner_rows()
    if left.nodes[0] != right.nodes[0]:
        yield right.partner_rows()


def _traverse_tiles(min_cosine: float, batch: pa.RecordBatch) -> Iterator[Columns]:
    keys = list(zip(batch["group"].to_pylist(), batch["tree"].to_pylist()))
    contents = dict(zip(keys, batch["content"]))
    for (group, tree), partners in zip(keys, batch["partners"].to_pylist()):
        for partner in partners:
            yield from _traverse_pair(
                _TraversalState(contents[group, tree]),
                _TraversalState(contents[group, partner]),
                min_cosine,
            )


def _traverse(points: DataFrame, cells: Cells, min_cosine: float) -> DataFrame:
    tiles = _build_tiles(
        points, _build_trees(points, cells.measured(points), min_cosine)
    )
    schema = "node bigint, root bigint, n_partners bigint"
    return materialize(
        map_groups(
            tiles,
            ["tile"],
            partial(_traverse_tiles, min_cosine),
            schema,
            _TREES_PER_TILE_SIDE,
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    tree_size: int = _TREE_SIZE,
    sample_points: int = SAMPLE_POINTS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every ``(vec_id, embedding, label)`` row.

    Two rows are linked if they share a label and their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` is the number of other rows linked to a row, ``component_id`` is the smallest id in its
    connected component, and ``kept`` marks the row with that id. Other columns are ignored. Empty input returns no
    rows.

    A row has no links if its label or vector is null, or if the vector is empty, zero, or contains a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with a null
    id can be linked but is never kept. ``tree_size`` bounds per-task memory, and ``sample_points`` bounds the sample
    used to fit the cells. Neither affects the result.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    require_columns(embeddings, {"vec_id": None, "embedding": None, "label": None})
    vector = F.col("embedding").cast("array<double>")
    is_valid_vector = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    group = F.when(
        is_valid_vector,
        F.concat(
            F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
        ),
    )
    rows = embeddings.select("vec_id", group.alias("group"), vector.alias("vector"))
    valid_df = rows.filter(F.col("group").isNotNull())

    distinct = valid_df.groupBy("group", "vector").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("smallest")
    )
    signs = F.transform(F.slice("vector", 1, _ORDERING_COMPONENTS), lambda x: x > 0)
    cells = Cells.fit(valid_df, sample_points)
    points = with_position(
        cells.assign(distinct).withColumn("signs", signs),
        "group",
        "cell",
        "signs",
        "vector",
    )
    points = points.withColumnRenamed("position", "node").withColumn(
        "tree", F.floor(F.col("node") / tree_size)
    )
    traversal_df = _traverse(points, cells, min_cosine)
    link_counts = traversal_df.groupBy("node").agg(
        (F.sum("n_partners") - 1).alias("n_links")
    )
    edges = traversal_df.filter(F.col("node") != F.col("root")).select("node", "root")
    components = propagate_component_min(
        points.select("node", "smallest").join(link_counts, "node"), edges
    )

    linked_df = valid_df.join(
        points.select("node", "group", "vector").join(components, "node"),
        ["group", "vector"],
    )
    invalid_df = rows.filter(F.col("group").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    results = linked_df.select(
        "vec_id", "n_links", F.col("smallest").alias("component_id")
    ).union(invalid_df)
    return results.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
