"""Frequent-prefix counting over rows of keys, using multikey three-way quicksort (Bentley and Sedgewick, 1997).

A partition holds pointers to rows that share their first ``depth`` keys. It is split on the next key into partitions
less than, equal to and greater than a pivot. The size of the equal partition is the count of a prefix, and only that
partition advances to the following key. Partitions too small to contain a frequent prefix are pruned without sorting.

Each iteration is vectorized across all partitions, so it takes only a few array operations.
"""

from collections.abc import Sequence

import numpy as np


def find_frequent_prefixes(
    keys: np.ndarray, weights: np.ndarray, min_counts: Sequence[int]
) -> np.ndarray:
    """Return ``row, length, count`` once per frequent prefix, where the prefix is the first ``length`` keys of ``row``.

    Each row contributes its positive weight to the count. A prefix is frequent if its count is at least
    ``min_counts[length - 1]``. These thresholds must be positive and non-decreasing.
    """
    n_rows, max_depth = keys.shape
    flat, rng = keys.ravel(), np.random.default_rng(0)
    thresholds = np.array([*min_counts, np.iinfo(np.int64).max])
    # Each pointer is the index in ``flat`` of the next key to compare for its row.
    pointers = np.arange(n_rows) * max_depth
    sizes = np.array([n_rows])
    depths = np.array([0])
    weights = np.repeat(weights, max_depth)
    results = [np.empty((0, 3), np.int64)]
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        pivots = pointers[starts + rng.integers(sizes)]
        row_keys = flat[pointers]
        pivot_keys = np.repeat(flat[pivots], sizes)
        row_weights = weights[pointers]
        parts = []
        for mask, depth_step in (
            (row_keys < pivot_keys, 0),
            (row_keys == pivot_keys, 1),
            (row_keys > pivot_keys, 0),
        ):
            counts = np.add.reduceat(row_weights * mask, starts)
            if depth_step:
                results.append(
                    np.column_stack([pivots // max_depth, depths + 1, counts])[
                        counts >= thresholds[depths]
                    ]
                )
            is_active = counts >= thresholds[depths + depth_step]
            indices = np.flatnonzero(mask & np.repeat(is_active, sizes))
            new_sizes = np.diff(
                np.searchsorted(indices, starts[is_active]), append=len(indices)
            )
            parts.append(
                (
                    pointers[indices] + depth_step,
                    new_sizes,
                    depths[is_active] + depth_step,
                )
            )
        pointers, sizes, depths = map(np.concatenate, zip(*parts))
    return np.concatenate(results)
