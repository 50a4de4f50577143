"""Executor-side detection of periodic runs in texts, using online dynamic programming over sparse diagonals.

Equal words ``lag`` positions apart lie on a *diagonal* of a text's self-comparison matrix. A span with period ``lag``
is a contiguous series of such matches. Words are scanned in order, visiting only earlier occurrences of the current
word rather than the full matrix. Each occurrence increments the match length for its lag, and a run is emitted as soon
as its diagonal ends with enough matches.

Two exact optimizations keep this near linear, even when a heavily repeated word would otherwise make it quadratic:

- A diagonal needs at least ``lag`` matches, so lags of ``width`` or more are searched only among occurrences that share
  a *context* (an n-gram of ``width`` words). The width doubles with each pass.
- Each active lag stores its start position, so its match length grows implicitly as the scan advances. Only occurrences
  that start or end a diagonal are visited, namely those whose previous or next word differs.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def scan_diagonals(
    occurrences: Iterable[tuple[int, int, int, int]], width: int, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``start, length, lag`` for each maximal span with a period below ``2 * width``, as soon as it ends.

    ``occurrences`` holds ``position, context, previous word, next word`` tuples in position order. Spans that end at
    the same position are yielded smallest lag first. A span must cover at least two periods and ``min_words`` words.
    """
    # Positions seen so far for each context, in groups that share the same previous and next word.
    groups_by_context: dict[int, list[tuple[int, int, list[int]]]] = defaultdict(list)
    start_by_lag: dict[int, int] = {}
    for position, context, prev_word, next_word in occurrences:
        groups = groups_by_context[context]
        cutoff = position - 2 * width
        for group_prev_word, group_next_word, group_positions in reversed(groups):
            if group_positions[-1] <= cutoff:
                break
            is_start = group_prev_word != prev_word
            is_end = group_next_word != next_word
            for earlier_position in (
                reversed(group_positions) if is_start or is_end else ()
            ):
                if earlier_position <= cutoff:
                    break
                lag = position - earlier_position
                if is_start:
                    start_by_lag[lag] = position
                if is_end:
                    n_matches = position + width - start_by_lag.pop(lag)
                    if n_matches >= max(lag, min_words - lag):
                        yield earlier_position + width - n_matches, n_matches + lag, lag
        if groups and groups[-1][:2] == (prev_word, next_word):
            groups[-1][2].append(position)
        else:
            groups.append((prev_word, next_word, [position]))


@dataclass(frozen=True)
class _Contexts:
    """N-grams of ``width`` words that repeat within their text, as start ``positions`` and n-gram ids (``names``)."""

    width: int
    positions: np.ndarray
    names: np.ndarray

    @classmethod
    def recurring(
        cls,
        width: int,
        positions: np.ndarray,
        high_keys: np.ndarray,
        low_keys: np.ndarray,
    ) -> Self:
        """Select the repeated contexts, given a composite key of two integers below 2**31 for each position."""
        context_ids = (
            pa.array(high_keys.astype(np.int64) << 32 | low_keys)
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeated = np.flatnonzero(np.bincount(context_ids)[context_ids] > 1)
        return cls(width, positions[repeated], context_ids[repeated])

    def doubled(self) -> Self:
        """Return the repeated contexts of twice the width.

        A context can repeat only if all its narrower subcontexts do, so those are adjacent in ``positions``.
        """
        width, positions = self.width, self.positions
        left_idx = np.flatnonzero(positions[width:] - positions[:-width] == width)
        return self.recurring(
            2 * width,
            positions[left_idx],
            self.names[left_idx],
            self.names[left_idx + width],
        )

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Return the input tuples for :func:`scan_diagonals`.

        Contexts whose neighbouring words never vary are skipped, since they cannot start or end a diagonal.
        """
        ids = self.names
        prev_words = words[self.positions - 1]
        next_words = words[self.positions + self.width]
        ref_idx = np.zeros(ids.max() + 1, np.int64)
        ref_idx[ids] = np.arange(len(ids))
        varies = np.zeros(len(ref_idx), bool)
        varies[
            ids[
                (prev_words != prev_words[ref_idx[ids]])
                | (next_words != next_words[ref_idx[ids]])
            ]
        ] = True
        return zip(
            *(
                values[varies[ids]].tolist()
                for values in (self.positions, ids, prev_words, next_words)
            )
        )


def find_runs(
    words: np.ndarray, text_offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a ``text, start, length, period`` row for each periodic run, ordered by text, start and period.

    ``words`` holds the concatenated zero-based word ids of all texts. ``text_offsets`` holds the start of each text,
    followed by the total word count.
    """
    # Insert a unique negative sentinel before each text and after the last, so diagonals end at text boundaries.
    padded_words = np.insert(words, text_offsets, -1 - np.arange(len(text_offsets)))
    text_ids = np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_offsets))
    contexts = _Contexts.recurring(
        1, np.arange(len(words)) + text_ids + 1, text_ids, words
    )
    periods: dict[tuple[int, int], int] = {}
    while len(contexts.positions):
        # At least half the words of a run are matches, so the shortest lags can be deferred to a context that wide.
        if 4 * contexts.width > min_words + 1:
            for start, length, lag in scan_diagonals(
                contexts.occurrences(padded_words), contexts.width, min_words
            ):
                # Multiples of a period produce the same span, so keep only the first lag.
                periods.setdefault((start, length), lag)
        contexts = contexts.doubled()
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    starts, lags, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    sentinel_positions = text_offsets + np.arange(len(text_offsets))
    run_text_ids = np.searchsorted(sentinel_positions, starts) - 1
    return np.column_stack(
        [run_text_ids, starts - sentinel_positions[run_text_ids] - 1, lengths, lags]
    )
