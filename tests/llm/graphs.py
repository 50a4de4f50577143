"""Pure-Python reference implementation of connected components."""

from collections.abc import Callable, Sequence


def min_reachable_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum non-null id in each node's connected component, or None if it has none."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            component = [start]
            for node in component:
                component += [
                    other
                    for other in range(len(ids))
                    if has_edge(node, other) and other not in component
                ]
            non_null_ids = [ids[node] for node in component if ids[node] is not None]
            min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[node] for node in range(len(ids))]
