"""Task-local steps of the sparse suffix array: selecting suffixes and comparing them within a bucket.

A *window* is a sequence of ``min_words`` words, and a *seed* is a shorter n-gram. A window's *anchor* is the start of
its minimizer: the seed with the smallest hash, taking the leftmost on ties. This depends only on the window's words, so
identical windows have their anchors at the same offset and only suffixes at anchors are needed, about one in twenty.

Text that repeats with a short period has an anchor in every period. To keep the array sparse, an anchor whose windows
duplicate those of an earlier anchor in the same text is resolved locally and represented by the first occurrence.
"""

from typing import NamedTuple, Self

import numpy as np

from termtally.llm.tasks import SLICE_BYTES, bounded_slices
from termtally.llm.words import Words, hash_ngrams

_POSITION_MASK = np.uint64((1 << 32) - 1)


def _seed_words(min_words: int) -> int:
    return max(min_words // 4, 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, seed hash, word position and the word range its windows cover."""

    texts: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return self._make(values[rows] for values in self)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchors(words: Words, min_words: int) -> Anchors:
    """Return, in order, the anchors of all windows that do not cross a text boundary."""
    seeds = hash_ngrams(words.hashes(), _seed_words(min_words))
    text_indices = words.owners()
    sort_keys = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    minimizers = _sliding_minimum(sort_keys, min_words - _seed_words(min_words) + 1)
    window_starts = np.flatnonzero(
        text_indices[: len(minimizers)] == text_indices[min_words - 1 :]
    )
    window_anchors = (minimizers[window_starts] & _POSITION_MASK).astype(np.int64)
    is_first = np.diff(window_anchors, prepend=-1) != 0
    is_last = np.diff(window_anchors, append=-1) != 0
    positions = window_anchors[is_first]
    ends = window_starts[is_last] + min_words
    return Anchors(
        text_indices[positions],
        seeds[positions].view(np.int64),
        positions,
        window_starts[is_first],
        ends,
    )


class AnchorSplit(NamedTuple):
    """First occurrences (``distinct``), the subset with duplicates (``echoed``), and the duplicates (``echoes``)."""

    distinct: Anchors
    echoed: Anchors
    echoes: Anchors


def split_duplicate_anchors(words: Words, anchors: Anchors) -> AnchorSplit:
    """Separate out anchors that span the same words as an earlier anchor in the same text."""
    _, seed_ids, counts = np.unique(
        anchors.seeds + anchors.texts, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[seed_ids] > 1)
    n_bytes = (
        words.bounds[anchors.ends[candidates]]
        - words.bounds[anchors.starts[candidates]]
    )
    first_indices, seen = np.arange(len(seed_ids)), {}
    for chunk in bounded_slices(n_bytes, SLICE_BYTES):
        rows = candidates[chunk]
        contexts = zip(
            anchors.texts[rows].tolist(),
            words.passages(anchors.starts[rows], anchors.ends[rows]),
        )
        first_indices[rows] = list(map(seen.setdefault, contexts, rows.tolist()))
    is_duplicate = first_indices != np.arange(len(first_indices))
    return AnchorSplit(
        anchors.take(~is_duplicate),
        anchors.take(np.unique(first_indices[is_duplicate])),
        anchors.take(is_duplicate),
    )


class _SortedRows:
    """Rows of word ids sorted within each bucket, with the longest common prefix (LCP) lengths of adjacent rows."""

    def __init__(self, buckets: np.ndarray, rows: np.ndarray):
        keys = np.ascontiguousarray(np.column_stack([buckets, rows]), np.int32)
        order = np.argsort(keys.view(f"V{keys.itemsize * keys.shape[1]}").ravel())
        self._ranks = np.argsort(order)
        equals_previous = keys[order[1:]] == keys[order[:-1]]
        self._common = np.concatenate(
            [[-1], np.logical_and.accumulate(equals_previous, axis=1).sum(axis=1) - 1]
        )

    def classes(self, n_words: int) -> np.ndarray:
        """Return an equivalence class id per row, grouping rows by bucket and their first ``n_words`` words."""
        return np.cumsum(self._common < n_words)[self._ranks]


class Windows(NamedTuple):
    """Masks indexed by (anchor, window): whether the window exists, has a match, and has a match in an earlier row.

    ``shifts`` holds the word offset within each anchor's context at which the window in column 0 would start.
    """

    exists: np.ndarray
    has_equal: np.ndarray
    has_earlier: np.ndarray
    shifts: np.ndarray


def match_windows(
    buckets: np.ndarray, contexts: Words, n_before: np.ndarray, min_words: int
) -> Windows:
    """Find identical windows across anchors, given each anchor's context, in which ``n_before`` words precede it.

    Sorting the suffixes and comparing adjacent rows extends all matches to the right. Doing the same on the reversed
    preceding words extends them to the left. Two windows are identical if both extensions cover them. This also holds
    for non-adjacent anchors, so every match is found without enumerating pairs.
    """
    max_left = min_words - _seed_words(min_words)
    positions = np.arange(max_left + min_words) - (max_left - n_before)[:, None]
    has_word = (positions >= 0) & (positions < contexts.counts[:, None])
    word_ids = np.full(has_word.shape, -1, np.int32)
    word_ids[has_word] = contexts.vocabulary()[1]
    buckets = np.unique(buckets, return_inverse=True)[1]
    suffixes = _SortedRows(buckets, word_ids[:, max_left:])
    reversed_prefixes = _SortedRows(buckets, word_ids[:, :max_left][:, ::-1])

    exists = has_word[:, : max_left + 1] & has_word[:, min_words - 1 :]
    has_equal = np.zeros_like(exists)
    has_earlier = np.zeros_like(exists)
    for column in range(max_left + 1):
        rows = np.flatnonzero(exists[:, column])
        n_left = max_left - column
        class_ids = suffixes.classes(min_words - n_left) * (
            len(word_ids) + 1
        ) + reversed_prefixes.classes(n_left)
        unique_classes = np.unique_all(class_ids[rows])
        has_equal[rows, column] = (
            unique_classes.counts[unique_classes.inverse_indices] > 1
        )
        has_earlier[rows, column] = unique_classes.indices[
            unique_classes.inverse_indices
        ] < np.arange(len(rows))
    return Windows(exists, has_equal, has_earlier, n_before - max_left)
