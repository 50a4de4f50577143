"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs above a cosine similarity threshold.

The root covers the whole sphere, and the radius halves at each level. The centres of a node's children cover its points
at the child radius and are separated by more than that radius. The first child shares its parent's centre.

Points are stored in depth-first order, so every node is a contiguous range of points that starts with its centre. The
tree is then fully described by the level at which each point first becomes a centre.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termtally.llm.tasks import bounded_slices
from termtally.llm.words import expand_group_indices

# Beyond this depth, rounding error makes distances unreliable, so every point becomes its own node.
_MAX_LEVEL = 20

# Margin required to prune or accept a pair from its bounds. Borderline cases fall back to point-level cosines.
ROUNDING_TOLERANCE = 1e-6

_MIN_DENSE_PAIRS = 512
_ELEMENTS_PER_STEP = 1 << 19


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows are rescaled first so that squaring does not overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' depth-first tree order and, in that order, the level at which each becomes a centre."""
    cosines = points @ points.T
    order, levels = [], []
    stack = [(np.arange(len(points)), 0, 0)]
    while stack:
        members, level, centre_level = stack.pop()
        if len(members) == 1:
            order.append(members[0])
            levels.append(centre_level)
            continue
        min_cosine = 1 - 0.25**level / 2 if level < _MAX_LEVEL else np.inf
        children = []
        while len(members):
            is_covered = cosines[members[0], members] >= min_cosine
            is_covered[0] = True
            children.append(
                (
                    members[is_covered],
                    level + 1,
                    level + 1 if children else centre_level,
                )
            )
            members = members[~is_covered]
        stack.extend(reversed(children))
    return np.array(order), np.array(levels, np.int8)


class Level(NamedTuple):
    """The nodes at one tree level: their point ranges, centres and radii (distance to the furthest point)."""

    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree over unit ``points`` and their ``levels``, in the order returned by :func:`build_tree_layout`."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self._points, self._levels = points, levels
        self._known: dict[int, Level] = {}

    def level(self, depth: int) -> Level:
        if depth not in self._known:
            starts = np.flatnonzero(self._levels <= depth)
            ends = np.append(starts[1:], len(self._points))
            centres = self._points[starts]
            distances = np.linalg.norm(
                self._points - np.repeat(centres, ends - starts, axis=0), axis=1
            )
            self._known[depth] = Level(
                starts, ends, centres, np.maximum.reduceat(distances, starts)
            )
        return self._known[depth]


class Ranges(NamedTuple):
    """Index ranges into the points of one tree."""

    starts: np.ndarray
    ends: np.ndarray


def _iter_node_pairs(
    left: Level, right: Level, left_ranges: Ranges, right_ranges: Ranges
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of the node pairs in each range pair, with the cosine similarity of their centres."""
    left_starts, left_ends = np.searchsorted(left.starts, left_ranges)
    right_starts, right_ends = np.searchsorted(right.starts, right_ranges)
    widths = right_ends - right_starts
    n_pairs = (left_ends - left_starts) * widths
    for block in np.flatnonzero(n_pairs >= _MIN_DENSE_PAIRS):
        left_nodes = np.arange(left_starts[block], left_ends[block])
        b = np.arange(right_starts[block], right_ends[block])
        for a in np.array_split(left_nodes, n_pairs[block] // _ELEMENTS_PER_STEP + 1):
            yield a[:, None], b, left.centres[a] @ right.centres[b].T
    small_blocks = np.flatnonzero(n_pairs < _MIN_DENSE_PAIRS)
    for batch_slice in bounded_slices(
        n_pairs[small_blocks] * left.centres.shape[1], _ELEMENTS_PER_STEP
    ):
        group_indices, offsets = expand_group_indices(
            n_pairs[small_blocks[batch_slice]]
        )
        blocks = small_blocks[batch_slice][group_indices]
        a = left_starts[blocks] + offsets // widths[blocks]
        b = right_starts[blocks] + offsets % widths[blocks]
        yield a, b, np.einsum("ij,ij->i", left.centres[a], right.centres[b])


def _node_ranges(level: Level, nodes: np.ndarray, mask: np.ndarray) -> Ranges:
    nodes = np.broadcast_to(nodes, mask.shape)[mask]
    return Ranges(level.starts[nodes], level.ends[nodes])


def find_linked_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[Ranges, Ranges]]:
    """Find range pairs whose cross products hold exactly the point pairs with similarity >= ``min_cosine``, once each.

    A node pair is pruned if the distance between its centres exceeds the threshold plus both radii, and accepted in
    full if that distance is below the threshold minus both radii. Only the remaining pairs are expanded.
    """
    max_distance = chord_distance(min_cosine)

    def traverse(
        depth: int, left_ranges: Ranges, right_ranges: Ranges
    ) -> Iterator[tuple[Ranges, Ranges]]:
        left_level = left.level(depth)
        right_level = right.level(depth)
        for a, b, cosines in _iter_node_pairs(
            left_level, right_level, left_ranges, right_ranges
        ):
            excess = chord_distance(cosines) - max_distance
            margin = left_level.radii[a] + ROUNDING_TOLERANCE + right_level.radii[b]
            is_leaf_pair = (left_level.ends[a] - left_level.starts[a] == 1) & (
                right_level.ends[b] - right_level.starts[b] == 1
            )
            is_match = np.where(is_leaf_pair, cosines >= min_cosine, excess < -margin)
            to_expand = ~is_leaf_pair & (np.abs(excess) <= margin)
            yield _node_ranges(left_level, a, is_match), _node_ranges(
                right_level, b, is_match
            )
            if to_expand.any():
                yield from traverse(
                    depth + 1,
                    _node_ranges(left_level, a, to_expand),
                    _node_ranges(right_level, b, to_expand),
                )

    return traverse(0, Ranges(*left.level(0)[:2]), Ranges(*right.level(0)[:2]))
