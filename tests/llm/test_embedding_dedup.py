import numpy as np
import pytest
from pyspark.sql import functions as F

from termtally.llm.cover_tree import CoverTree, build_tree_layout, find_linked_ranges
from termtally.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.graphs import min_reachable_ids
from tests.support import assert_rows, measured, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_points(seed, n_points, n_dimensions):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, n_dimensions))
    noise = rng.normal(size=(n_points, n_dimensions)) * rng.choice(
        [0, 1e-9, 0.02, 0.3, 3], (n_points, 1)
    )
    points = rng.permutation(centres[np.arange(n_points) % 12] + noise)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points):
    order, levels = build_tree_layout(points)
    return points[order], CoverTree(points[order], levels)


def test_cover_tree_satisfies_nesting_covering_and_sibling_separation():
    _, tree = build_cover_tree(generate_clustered_points(1, 300, 5))
    for depth in range(1, 8):
        level, radius = tree.level(depth), 2 / 2**depth
        assert set(tree.level(depth - 1).starts) <= set(level.starts)
        assert level.radii.max() <= radius
        distances = np.linalg.norm(level.centres[:, None] - level.centres, axis=2)
        parents = np.searchsorted(
            tree.level(depth - 1).starts, level.starts, side="right"
        )
        assert distances[np.triu(parents[:, None] == parents, 1)].min() > radius


@pytest.mark.parametrize("n_dimensions", [2, 6, 64])
def test_traversal_yields_each_similar_pair_once(n_dimensions):
    (a, left), (b, right) = (
        build_cover_tree(generate_clustered_points(seed, 900, n_dimensions))
        for seed in (1, 2)
    )
    pair_counts = np.zeros((len(a), len(b)), int)
    n_ranges = 0
    for left_ranges, right_ranges in find_linked_ranges(left, right, 0.93):
        for row_start, row_end, column_start, column_end in zip(
            *left_ranges, *right_ranges
        ):
            pair_counts[row_start:row_end, column_start:column_end] += 1
            n_ranges += 1
    assert (pair_counts == (a @ b.T >= 0.93)).all()
    assert n_ranges < pair_counts.sum() / 3


@pytest.mark.parametrize(
    ("tree_size", "sample_points"), [(16, 2048), (2048, 2048), (7, 5)]
)
def test_groups_match_brute_force(spark, tree_size, sample_points):
    rows = [
        (i, (vector * (1 + i % 2)).tolist(), i % 5 % 2)
        for i, vector in enumerate(generate_clustered_points(3, 240, 4))
    ]
    first = rows[0][1]
    rows += [
        rows[0],
        (1, first, 0),
        (None, first, 0),
        (300, first, None),
        (301, first, None),
        (302, first[:3], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [None, 1, 1, 1],
        [float("nan"), 1, 1, 1],
        [float("-inf"), 1, 1, 1],
    ]
    rows += [(400 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]

    def normalize(vector):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else np.zeros(0)
        )

    ids, unit_vectors, labels = zip(
        *((vec_id, normalize(vector), label) for vec_id, vector, label in rows)
    )

    def is_near_duplicate(a, b):
        comparable = (
            a != b
            and labels[a] is not None
            and labels[a] == labels[b]
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return bool(comparable and unit_vectors[a] @ unit_vectors[b] >= 0.93)

    expected = [
        (
            ids[a],
            sum(is_near_duplicate(a, b) for b in range(len(rows))),
            min_id,
            ids[a] == min_id,
        )
        for a, min_id in enumerate(min_reachable_ids(ids, is_near_duplicate))
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "group", "vector", "n_links", "kept"], F.lit("extra")
    )
    embeddings = create_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    assert_rows(
        find_near_duplicate_vectors(
            embeddings, tree_size=tree_size, sample_points=sample_points
        ),
        expected,
    )


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark):
    rng, shuffle_bytes = np.random.default_rng(0), []
    for n_clusters in (40, 80):
        vectors = np.repeat(rng.normal(size=(n_clusters, 32)), 50, axis=0)
        vectors += rng.normal(size=vectors.shape) / 10
        embeddings = create_df(
            spark, SCHEMA, [(i, vector, 0) for i, vector in enumerate(vectors)]
        )
        with measured(spark) as metrics:
            actual = find_near_duplicate_vectors(embeddings, tree_size=32).collect()
        assert_rows(
            actual, [(i, 49, i - i % 50, i % 50 == 0) for i in range(len(vectors))]
        )
        shuffle_bytes.append(metrics.bytes_shuffled)
    assert shuffle_bytes[1] < 2.2 * shuffle_bytes[0]


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).collect() == []
