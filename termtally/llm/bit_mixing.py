"""Executor-side numerical routines for bit-level text prediction with logistic context mixing.

A *gram* is a byte 5-gram: a target byte and the four preceding bytes, packed into a little-endian integer. Each bit of
the target byte has five contexts: the preceding bits of that byte combined with the previous 0 to 4 bytes. Each context
has its own zero and one counts. The logits of those counts are mixed with weights selected by a *gate*, which encodes
the bucketed observation counts of the two longest contexts.

These values depend only on the gram, so they are computed once per distinct gram rather than once per byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from termtally.llm.words import ASCII_LOWER, Words, expand_group_indices

N_ORDERS = 5
# Bytes of text that share one table of weighted logits. Grams repeat, so a larger table lowers the cost per byte.
TABLE_BYTES = 4_000_000

_END_OF_TEXT = ord("\n")
_CONTEXT_BITS = 8 * (N_ORDERS - 1)
_GRAM_MASK = (1 << _CONTEXT_BITS + 8) - 1
_NO_GRAM = -1
_SHIFTS = np.arange(7, -1, -1)
_SIGNS = (2 * (np.arange(256)[:, None] >> _SHIFTS & 1) - 1).astype(np.float32)
# Indexed by the XOR of two keys, capped at 256. Marks the bits of their target bytes that have the same context.
_IS_SHARED = (np.arange(257)[:, None] >> _SHIFTS + 1 == 0).astype(np.float32)

_PRIOR_COUNT = np.float32(0.2)
_EVIDENCE_LEVELS = 8
_MAX_LOGIT = 30
# This many inverse probabilities, each at most exp(_MAX_LOGIT), can be multiplied without overflowing a double.
_BITS_PER_LOG_CALL = 16
INITIAL_WEIGHTS = np.tile([0.1, 0.1, 0.2, 0.3, 0.4], (_EVIDENCE_LEVELS**2, 1))

_GRAMS_PER_UPDATE = 2048
_INITIAL_CURVATURE = 20
_MAX_WEIGHT_STEP = 0.25

_SEGMENT_BYTES = 256
_SEGMENTS_PER_TABLE = TABLE_BYTES // _SEGMENT_BYTES
_SEGMENTS_PER_STEP = 64
_GAIN_LEARNING_RATE = 0.2
_GAIN_DAMPING = 300.0**2
_IS_PADDING = np.arange(_SEGMENT_BYTES) >= np.arange(_SEGMENT_BYTES + 1)[:, None]


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an array with each text's unmasked grams stored contiguously, plus per-text start offsets and lengths.

    A text is modelled as its ASCII-lowercased words, each followed by a space, with a line feed marking the end.
    """
    words = Words.split(texts, ASCII_LOWER)
    bounds = words.bounds[words.firsts]
    pad_indices = np.repeat(bounds, [N_ORDERS - 1] * len(texts) + [_SEGMENT_BYTES + 8])
    padded = np.insert(
        np.frombuffer(words.content, np.uint8), pad_indices, _END_OF_TEXT
    )
    raw_grams = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    return (
        raw_grams,
        bounds[:-1] + (N_ORDERS - 1) * np.arange(len(texts)),
        np.diff(bounds) + 1,
    )


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams in the texts and their occurrence counts."""
    raw_grams, starts, lengths = _extract_grams(texts)
    gap_indices = (starts[1:, None] - np.arange(1, N_ORDERS - 1)).ravel()
    return np.unique(
        np.delete(raw_grams[: starts[-1] + lengths[-1]] & _GRAM_MASK, gap_indices),
        return_counts=True,
    )


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """Build keys of shape (order, gram). Each packs the order, that many context bytes and the target byte (lowest)."""
    orders = np.arange(N_ORDERS)[:, None]
    contexts = (grams & (1 << _CONTEXT_BITS) - 1) >> _CONTEXT_BITS - 8 * orders
    return (orders << _CONTEXT_BITS | contexts) << 8 | grams >> _CONTEXT_BITS & 255


@dataclass(frozen=True)
class BitCounts:
    """Lookup table of sorted ``keys`` and their zero and one ``counts`` per target bit, most significant bit first.

    A byte that never followed its context has no entry. It shares its leading bits with the nearest key by XOR
    distance, so that key provides all the counts available for it.
    """

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_occurrences(cls, keys: np.ndarray, n_occurrences: np.ndarray) -> Self:
        """Build a table from distinct keys and their counts. Each context must include every byte seen after it."""
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        cumulative_counts = np.concatenate([[0], np.cumsum(n_occurrences[sort_order])])
        counts = np.empty((2, len(keys), 8), np.float32)
        for bit, shift in enumerate(_SHIFTS):
            bounds = (keys >> shift & ~1) + np.arange(3)[:, None] << shift
            counts[:, :, bit] = np.diff(
                cumulative_counts[np.searchsorted(keys, bounds)], axis=0
            )
        return cls(keys, counts)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts per key and bit. Both are 0 for contexts missing from this table."""
        if not len(self.keys):
            return np.zeros((2, *keys.shape, 8), np.float32)
        indices, distances = self._nearest(keys)
        return self.counts.take(indices, axis=1) * _IS_SHARED.take(distances, axis=0)

    def lacked_contexts(self, grams: np.ndarray) -> np.ndarray:
        """Return the grams' distinct contexts missing from this table. A context is a key without its target byte."""
        contexts = np.unique(gram_keys(grams) >> 8)
        return (
            contexts[self._nearest(contexts << 8)[1] > 255]
            if len(self.keys)
            else contexts
        )

    def _nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        right = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        left = np.maximum(right - 1, 0)
        indices = np.where(
            self.keys[left] ^ keys < self.keys[right] ^ keys, left, right
        )
        return indices, np.minimum(self.keys[indices] ^ keys, 256)


def _lookup_bit_counts(
    grams: np.ndarray, tables: Sequence[BitCounts]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero and one counts of shape (order, gram, bit), and signs of shape (gram, bit): +1 if set, else -1."""
    keys = gram_keys(grams)
    zeros, ones = reduce(np.add, (table.look_up(keys) for table in tables))
    return zeros, ones, _SIGNS.take(keys[0], axis=0)


def _logits(n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
    return np.log((n_pos + _PRIOR_COUNT) / (n_neg + _PRIOR_COUNT))


def _evidence_level(counts: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale: level 0 for a count of zero, then one level per factor of three."""
    return np.minimum(
        np.log1p(2.5 * counts) / np.log(np.float32(3)), _EVIDENCE_LEVELS - 1
    ).astype(np.uint8)


def _gates(evidence_levels: np.ndarray) -> np.ndarray:
    return evidence_levels[-1] * _EVIDENCE_LEVELS + evidence_levels[-2]


def learn_weights(
    grams: np.ndarray, n_occurrences: np.ndarray, tables: Sequence[BitCounts]
) -> np.ndarray:
    """Fit mixing weights of shape (gate, order) with one online pass of Newton updates over pre-shuffled grams.

    Every context of the grams must be in one of the ``tables``. Each bit is predicted from leave-one-out counts;
    otherwise the longest context would appear to be a perfect predictor.
    """
    weights = INITIAL_WEIGHTS.copy()
    curvature = np.tile(_INITIAL_CURVATURE * np.eye(N_ORDERS), (len(weights), 1, 1))
    for start in range(0, len(grams), _GRAMS_PER_UPDATE):
        batch = slice(start, start + _GRAMS_PER_UPDATE)
        zeros, ones, signs = _lookup_bit_counts(grams[batch], tables)
        n_pos = np.where(signs > 0, ones, zeros) - 1
        n_neg = np.where(signs > 0, zeros, ones)
        logits = _logits(n_pos, n_neg).reshape(N_ORDERS, -1).astype(float)
        gates = (
            _gates(_evidence_level(n_pos[-2:] + n_neg[-2:])).ravel().astype(np.int64)
        )
        mixed_logits = (
            (weights.T.take(gates, axis=1) * logits)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        bit_grads = logits * (
            np.repeat(n_occurrences[batch], 8) / (1 + np.exp(mixed_logits))
        )
        gradient = np.transpose(
            [np.bincount(gates, grad, len(weights)) for grad in bit_grads]
        )
        curvature += np.transpose(
            [
                [np.bincount(gates, grad * x, len(weights)) for x in logits]
                for grad in bit_grads
            ]
        )
        weights += np.linalg.solve(curvature, gradient[:, :, None])[:, :, 0].clip(
            -_MAX_WEIGHT_STEP, _MAX_WEIGHT_STEP
        )
    return weights


def _steps(positions: np.ndarray) -> Iterator[slice]:
    """Yield slices over runs of equal positions, with at most ``_SEGMENTS_PER_STEP`` elements per slice."""
    run_bounds = np.flatnonzero(np.diff(positions, prepend=-1, append=-1)).tolist()
    for run_start, run_end in zip(run_bounds, run_bounds[1:]):
        for start in range(run_start, run_end, _SEGMENTS_PER_STEP):
            yield slice(start, min(start + _SEGMENTS_PER_STEP, run_end))


@dataclass(frozen=True)
class BitMixer:
    """Context-mixing model with count ``tables`` over disjoint contexts and ``weights`` of shape (gate, order)."""

    tables: tuple[BitCounts, ...]
    weights: np.ndarray

    def votes(self, grams: np.ndarray) -> np.ndarray:
        """Return the weighted logit of each observed bit value, with shape (order, gram, bit)."""
        zeros, ones, signs = _lookup_bit_counts(grams, self.tables)
        weights = self.weights.T.astype(np.float32).take(
            _gates(_evidence_level(zeros[-2:] + ones[-2:])), axis=1
        )
        return _logits(ones, zeros) * weights * (signs * (grams != _NO_GRAM)[:, None])

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits under the model and its normalized length in bytes.

        The mixer adapts online within each text. Every order has a gain, initialized to 1, that takes a gradient step
        after each 256-byte segment, so a bit is predicted only from preceding data. Texts are batched together but
        scored independently.
        """
        raw_grams, starts, lengths = _extract_grams(texts)
        text_indices, positions = expand_group_indices(-(-lengths // _SEGMENT_BYTES))
        sort_order = np.argsort(positions, kind="stable")
        state = _ScoringState(len(texts))
        segments = sliding_window_view(raw_grams, _SEGMENT_BYTES)
        for batch_start in range(0, len(sort_order), _SEGMENTS_PER_TABLE):
            batch = sort_order[batch_start : batch_start + _SEGMENTS_PER_TABLE]
            rows = text_indices[batch]
            offsets = positions[batch] * _SEGMENT_BYTES
            grams = segments[starts[rows] + offsets]
            sizes = np.minimum(lengths[rows] - offsets, _SEGMENT_BYTES)
            grams &= _GRAM_MASK
            grams[_IS_PADDING[sizes]] = _NO_GRAM
            logit_table, indices = self._vote_table(grams)
            for step in _steps(positions[batch]):
                state.read(
                    rows[step], logit_table.take(indices[step], axis=1), sizes[step]
                )
        return state.n_bits, lengths

    def _vote_table(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a table of weighted logits for the distinct grams, and each input gram's index into it."""
        encoded = pa.array(grams.ravel()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        table = np.empty((N_ORDERS, len(distinct), 8), np.float32)
        for start in range(0, len(distinct), _GRAMS_PER_UPDATE):
            table[:, start : start + _GRAMS_PER_UPDATE] = self.votes(
                distinct[start : start + _GRAMS_PER_UPDATE]
            )
        return table, encoded.indices.to_numpy().reshape(grams.shape)


class _ScoringState:
    """Accumulated code length and learned gains for each text in a batch."""

    def __init__(self, n_texts: int):
        self.n_bits = np.zeros(n_texts)
        self._gains = np.ones((n_texts, N_ORDERS), np.float32)
        self._squared_gradients = np.full(
            (n_texts, N_ORDERS), _GAIN_DAMPING, np.float32
        )

    def read(self, rows: np.ndarray, logits: np.ndarray, sizes: np.ndarray) -> None:
        """Score each row's next ``sizes`` bytes and update its gains. ``logits`` has shape (order, row, byte, bit)."""
        logits = logits.reshape(N_ORDERS, len(rows), -1)
        odds_against = np.exp(
            np.einsum("ksn,sk->sn", logits, -self._gains[rows]).clip(
                -_MAX_LOGIT, _MAX_LOGIT
            )
        )
        inverse_probs = 1 + odds_against
        products = inverse_probs.reshape(len(rows), _BITS_PER_LOG_CALL, -1).prod(
            axis=1, dtype=float
        )
        # Padding has zero logits, so each padded bit adds exactly one bit to the code length. Subtract those.
        self.n_bits[rows] += np.log2(products).sum(axis=1) - 8 * (
            _SEGMENT_BYTES - sizes
        )
        gradients = np.einsum("ksn,sn->sk", logits, odds_against / inverse_probs)
        self._squared_gradients[rows] += gradients**2
        self._gains[rows] += (
            _GAIN_LEARNING_RATE * gradients / np.sqrt(self._squared_gradients[rows])
        )
