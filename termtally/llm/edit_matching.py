"""Executor-side approximate matching of items in texts, within a maximum word-level edit distance.

An item that allows ``k`` edits is split into ``k + 1`` disjoint pieces. By the pigeonhole principle, every matching
passage contains at least one piece unchanged. Only the window around such a hit is verified with Myers' bit-parallel
edit distance, and only if enough of its words occur in the item.

Any disjoint pieces are valid. When an even split would produce common pieces, as with a template shared by many items,
the item is split more finely and its rarest pieces are selected.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termtally.llm.tasks import bounded_slices
from termtally.llm.words import Words, expand_group_indices, hash_ngrams

# Longer pieces are looked up by prefix. This can only add false positives, and every hit is verified.
_MAX_PROBE_WORDS = 8
_FINER_PIECE_WORDS = (4, 3, 2, 1)
_SIEVE_SLOTS_PER_PIECE = 64
_ENTRIES_PER_STEP = 1 << 20


def closest_passage(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from a non-empty pattern to any text span, and the first such span's end."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    high_bit = 1 << len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    # One column of the distance matrix, encoded as bit vectors of its positive and negative vertical deltas.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class Pieces(NamedTuple):
    """Parallel arrays of each piece's item, offset within the item, lookup length in words, and lookup hash."""

    items: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    def take(self, selection: np.ndarray) -> "Pieces":
        return Pieces(*(values[selection] for values in self))


def _count_ngram_hashes(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and occurrence count of the ``size``-word n-gram starting at each position."""
    ngram_hashes = hash_ngrams(hashes, size)
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    return ngram_hashes, np.bincount(ngram_ids).astype(np.int32)[ngram_ids]


def _select_rarest_pieces(
    words: Words, hashes: np.ndarray, n_pieces: np.ndarray
) -> Pieces:
    """Select ``n_pieces`` disjoint pieces per item, from the even split whose rarest pieces are least likely to match.

    The items serve as a proxy for the corpus: a piece's hit probability is estimated from its other occurrences in the
    items and from the frequencies of its words.
    """
    lengths = words.counts
    get_ngram_stats = cache(partial(_count_ngram_hashes, hashes))
    candidates = []
    hit_rates = []
    cum_log_freqs = np.concatenate(
        [[0], np.cumsum(np.log(get_ngram_stats(1)[1] / max(len(hashes), 1)))]
    )
    for n_splits in (
        n_pieces,
        *(np.maximum(lengths // size, n_pieces) for size in _FINER_PIECE_WORDS),
    ):
        items, ranks = expand_group_indices(n_splits)
        starts, ends = (
            rank * lengths[items] // n_splits[items] for rank in (ranks, ranks + 1)
        )
        pieces = Pieces(
            items,
            starts,
            np.minimum(ends - starts, _MAX_PROBE_WORDS),
            np.empty(len(items), np.uint64),
        )
        positions = words.firsts[items] + starts
        hit_probs = np.exp(
            cum_log_freqs[positions + pieces.sizes] - cum_log_freqs[positions]
        )
        for size in np.unique(pieces.sizes).tolist():
            (ngram_hashes, counts), size_mask = (
                get_ngram_stats(size),
                pieces.sizes == size,
            )
            pieces.hashes[size_mask] = ngram_hashes[positions[size_mask]]
            hit_probs[size_mask] += (counts[positions[size_mask]] - 1) / len(hashes)
        rarest = np.lexsort((hit_probs, items))[ranks < n_pieces[items]]
        candidates.append(pieces.take(rarest))
        hit_rates.append(np.bincount(items[rarest], hit_probs[rarest], len(lengths)))
    best = np.argmin(hit_rates, axis=0)[candidates[0].items]
    return Pieces(*(np.choose(best, values) for values in zip(*candidates)))


class _PieceLookup:
    """Hash index over pieces of one size, with a bitmap prefilter that rejects most n-grams in a single lookup."""

    def __init__(self, pieces: Pieces):
        self._pieces = pieces.take(np.argsort(pieces.hashes))
        n_bits = (len(pieces.hashes) * _SIEVE_SLOTS_PER_PIECE).bit_length()
        self._shift = 64 - n_bits
        self._sieve = np.zeros(1 << n_bits, bool)
        self._sieve[pieces.hashes >> self._shift] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, Pieces]]:
        """Yield bounded batches of the positions in ``hashes`` where a piece occurs, along with the matching pieces."""
        ngrams = hash_ngrams(hashes, self._pieces.sizes[0])
        positions = np.flatnonzero(self._sieve[(ngrams >> self._shift).view(np.int64)])
        starts, ends = (
            np.searchsorted(self._pieces.hashes, ngrams[positions], side)
            for side in ("left", "right")
        )
        for chunk in bounded_slices(ends - starts, _ENTRIES_PER_STEP):
            hit_idx, ranks = expand_group_indices(ends[chunk] - starts[chunk])
            yield positions[chunk][hit_idx], self._pieces.take(
                starts[chunk][hit_idx] + ranks
            )


class ItemIndex:
    """Approximate-match index over a block of items and their ``pieces``.

    An item's edit budget is ``error_rate`` times its word count. Items with fewer than ``min_words`` words are not
    matched against texts longer than the item.
    """

    def __init__(self, texts: pa.Array, error_rate: float, min_words: int):
        words = Words.folded(texts)
        hashes = words.hashes()
        self._texts = words.texts()
        self._lengths = words.counts
        self._min_words = min_words
        self._budgets = np.floor(self._lengths * error_rate).astype(np.int64)
        self._item_words = np.sort(hashes + words.owners().astype(np.uint64))
        self.pieces = _select_rarest_pieces(
            words, hashes, np.minimum(self._budgets + 1, self._lengths)
        )
        self._probes = [
            _PieceLookup(self.pieces.take(self.pieces.sizes == size))
            for size in np.unique(self.pieces.sizes)
        ]

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Return ``(text, item, distance, end)`` for the best match of each text-item pair within the edit budget."""
        words, best_matches = Words.folded(texts), {}
        hashes = words.hashes()
        candidates = [np.empty((4, 0), np.int64)]
        for positions, pieces in (
            hits for lookup in self._probes for hits in lookup.hits(hashes)
        ):
            candidates.append(
                self._sharing_enough(
                    _merge_adjacent_spans(self._surroundings(words, positions, pieces)),
                    hashes,
                )
            )
        text_ids, items, starts, ends = _merge_adjacent_spans(np.hstack(candidates))
        for text, item, start, passage in zip(
            text_ids.tolist(), items.tolist(), starts, words.passages(starts, ends)
        ):
            distance, end = closest_passage(self._texts[item].split(), passage.split())
            if distance <= self._budgets[item]:
                match = distance, start + end - words.firsts[text]
                best_matches[text, item] = min(
                    match, best_matches.get((text, item), match)
                )
        return [(*pair, *match) for pair, match in best_matches.items()]

    def _surroundings(
        self, words: Words, positions: np.ndarray, pieces: Pieces
    ) -> np.ndarray:
        """Return candidate spans as ``text, item, start, end``, covering every match that contains a hit unchanged."""
        texts = np.searchsorted(words.firsts, positions, "right") - 1
        starts = positions - pieces.offsets
        lengths = self._lengths[pieces.items]
        budgets = self._budgets[pieces.items]
        bounds = np.clip(
            [starts - budgets, starts + lengths + budgets],
            words.firsts[texts],
            words.firsts[texts + 1],
        )
        is_eligible = (lengths >= self._min_words) | (words.counts[texts] <= lengths)
        return np.vstack([texts, pieces.items, bounds])[:, is_eligible]

    def _sharing_enough(self, spans: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Keep spans whose word overlap with the item is at least the item's length minus its edit budget."""
        _, items, starts, ends = spans
        n_shared = np.zeros(len(items))
        for chunk in bounded_slices(ends - starts, _ENTRIES_PER_STEP):
            span_idx, offsets = expand_group_indices(ends[chunk] - starts[chunk])
            keys = hashes[starts[chunk][span_idx] + offsets] + items[chunk][
                span_idx
            ].astype(np.uint64)
            is_shared = (
                self._item_words.take(
                    np.searchsorted(self._item_words, keys), mode="clip"
                )
                == keys
            )
            n_shared[chunk] = np.bincount(span_idx, is_shared)
        return spans[:, n_shared >= self._lengths[items] - self._budgets[items]]


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans of each text-item pair, preserving the words they cover."""
    texts, items, starts, ends = spans[:, np.lexsort(spans[::-1])]
    is_new = np.ones(len(texts), bool)
    is_new[1:] = (
        (texts[1:] != texts[:-1]) | (items[1:] != items[:-1]) | (starts[1:] > ends[:-1])
    )
    return np.vstack(
        [
            texts[is_new],
            items[is_new],
            starts[is_new],
            np.maximum.reduceat(ends, np.flatnonzero(is_new)),
        ]
    )
