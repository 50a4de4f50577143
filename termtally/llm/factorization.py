"""A second-order factorization machine for binary classification of sparse rows.

Each pairwise feature interaction is weighted by the inner product of the two features' latent factors. Since

    sum over i < j of <v_i, v_j> x_i x_j  =  ( |sum of v_i x_i|^2 - sum of |v_i x_i|^2 ) / 2,

a row's score and gradient can be computed in time linear in its number of features.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from termtally.llm.words import expand_group_indices

N_PASSES = 3

_MIN_STEPS = 400
_ROWS_PER_STEP = 64
_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 1e-3
_MAX_GRADIENT_NORM = 1.0
_INITIAL_FACTOR_SIZE = 0.02


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format.

    ``offsets`` holds each row's start in ``features`` and ``values``, followed by the total entry count.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        sizes = np.diff(self.offsets)[indices]
        row_idx, positions = expand_group_indices(sizes)
        entry_idx = self.offsets[indices][row_idx] + positions
        return SparseRows(
            np.concatenate([[0], np.cumsum(sizes)]),
            self.features[entry_idx],
            self.values[entry_idx],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass
class FactorizationMachine:
    """A model with a ``bias``, per-feature linear ``weights``, and ``factors`` of shape ``(rank, n_features)``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        rank: int,
        n_passes: int = N_PASSES,
    ) -> Self:
        """Minimize log loss against targets in [0, 1] using seeded mini-batch stochastic gradient descent.

        Each epoch reshuffles the rows and visits each once. Small datasets train for more than ``n_passes`` epochs to
        reach at least 400 steps.
        """
        rng = np.random.default_rng(0)
        model = cls(
            0.0,
            np.zeros(n_features),
            rng.normal(0, _INITIAL_FACTOR_SIZE, (rank, n_features)),
        )
        steps_per_pass = math.ceil(len(targets) / _ROWS_PER_STEP)
        n_passes = max(n_passes, math.ceil(_MIN_STEPS / steps_per_pass))
        permutations = (rng.permutation(len(targets)) for _ in range(n_passes))
        batches = [
            batch_idx
            for order in permutations
            for batch_idx in np.array_split(order, steps_per_pass)
        ]
        for step, batch_idx in enumerate(batches):
            model._descend(
                rows.take(batch_idx),
                targets[batch_idx],
                _LEARNING_RATE * (1 - step / len(batches)),
            )
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        interactions = (
            np.square(rows.sums(scaled)).sum(axis=0)
            - rows.sums(np.square(scaled).sum(axis=0))
        ) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def _descend(self, rows: SparseRows, targets: np.ndarray, rate: float) -> None:
        errors = (self.probabilities(rows) - targets) / len(targets)
        sizes = np.diff(rows.offsets)
        active_features, inverse_idx = np.unique(rows.features, return_inverse=True)
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        entry_grads = np.repeat(errors, sizes) * rows.values
        weight_grads = np.bincount(inverse_idx, entry_grads)
        cross_terms = np.repeat(rows.sums(scaled), sizes, axis=1) - scaled
        factor_grads = np.array(
            [
                np.bincount(inverse_idx, entry_grads * cross_term)
                for cross_term in cross_terms
            ]
        )
        grad_norm = np.sqrt(
            errors.sum() ** 2
            + np.square(weight_grads).sum()
            + np.square(factor_grads).sum()
        )
        rate /= max(grad_norm / _MAX_GRADIENT_NORM, 1)
        self.bias -= rate * errors.sum()
        self.weights[active_features] -= rate * (
            weight_grads + _WEIGHT_DECAY * self.weights[active_features]
        )
        self.factors[:, active_features] -= rate * (
            factor_grads + _WEIGHT_DECAY * self.factors[:, active_features]
        )
