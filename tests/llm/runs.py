"""Brute-force reference implementation of periodic run detection."""

import hashlib
from collections.abc import Sequence

import numpy as np


def brute_force_runs(
    words: Sequence, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Compare the words at every shift and return ``(start, length, period)`` runs, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, 2 * period)
        ].tolist():
            segment = word_ids[start:end]
            if not any(
                (segment[shift:] == segment[:-shift]).all()
                for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    ).decode()


def summary(words: Sequence[bytes]) -> tuple:
    runs = brute_force_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), collapsed(words, runs)
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )
