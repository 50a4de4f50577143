"""Compute connected components over a distributed edge list.

Each iteration contracts the edges within each task to stars, then applies one step of pointer jumping. The algorithm
converges when every component is a single star. Edges are partitioned by leaf, never by root, so a very large component
does not end up in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.tasks import Columns, map_groups
from termtally.sources.scratch import materialize

LINKS_SCHEMA = "node bigint, root bigint"

_LINKS_PER_CONTRACTION = 1 << 19


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_links(links: pa.RecordBatch) -> Iterator[Columns]:
    yield contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return ``root, above``: each node that has multiple roots or is both leaf and root, with its smallest root."""
    leaves_df = links.select(F.col("node").alias("root"), F.col("root").alias("above"))
    by_node = leaves_df.unionByName(
        links.select("root"), allowMissingColumns=True
    ).groupBy("root")
    summary_df = by_node.agg(
        F.min("above").alias("above"), F.count("*").alias("n_roles")
    )
    return summary_df.filter(F.col("above").isNotNull() & (F.col("n_roles") > 1)).drop(
        "n_roles"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for an edge list of two integer columns.

    ``root`` is the smallest node in the component. Roots do not get a row of their own.
    """
    links = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    while True:
        links = materialize(
            map_groups(
                links,
                ["node", "root"],
                _contract_links,
                LINKS_SCHEMA,
                _LINKS_PER_CONTRACTION,
            )
        )
        unconverged_df = materialize(_find_unconverged_nodes(links))
        if not unconverged_df.count():
            return links
        links = links.join(unconverged_df, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def propagate_component_min(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``smallest`` with its minimum over each node's component. ``node`` must be unique."""
    labeled_df = nodes.join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labeled_df = materialize(labeled_df)
    # Materialize, because Spark only splits a skewed component when both sides of the join read from shuffles.
    minima_df = materialize(
        labeled_df.groupBy("root").agg(F.min("smallest").alias("smallest"))
    )
    return labeled_df.drop("smallest").join(minima_df, "root").select(nodes.columns)
