"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction has the weight <v_i, v_j>, the dot product of the features'
latent factor vectors. Summing over pairs takes only linear time, since for every factor

    sum over i < j of v_i x_i v_j x_j  =  ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leadlake.llm.batches import sizes_to_offsets, concat_ranges

BATCH_ROWS = 64
EPOCHS = 3
# Small training sets run for extra epochs to reach about this many updates.
MIN_STEPS = 200
WEIGHT_STEP, FACTOR_STEP = 0.2, 0.01
WEIGHT_PENALTY, FACTOR_PENALTY = 1e-4, 1e-3
INIT_SCALE = 0.01
# Damps the first AdaGrad update of a rare feature, whose gradient is noisy.
INITIAL_ACCUMULATOR = 1e-3


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` and must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def sum_rows(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.offsets[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """A model with linear ``weights`` (n_features,) and latent ``factors`` (rank, n_features)."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int
    ) -> FactorisationMachine:
        """Minimise the log loss with AdaGrad.

        Training is deterministic. An empty training set gives a model that always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, n_features), np.float32)
        model = cls(parameters[0], parameters[1:])
        if not len(labels):
            return model
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[:, seen_features] = rng.normal(
            0, INIT_SCALE, (rank, len(seen_features))
        )
        accumulator = np.full_like(parameters, INITIAL_ACCUMULATOR)
        learning_rates = np.float32([[WEIGHT_STEP]] + [[FACTOR_STEP]] * rank)
        l2_penalties = np.float32([[WEIGHT_PENALTY]] + [[FACTOR_PENALTY]] * rank)
        n_batches = -(-len(labels) // BATCH_ROWS)
        for _ in range(max(EPOCHS, MIN_STEPS // n_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                active, gradient = model.gradient(rows.take(batch), labels[batch])
                active_params = parameters.take(active, axis=1)
                gradient += l2_penalties * active_params
                accumulator[:, active] = sum_squares = (
                    accumulator.take(active, axis=1) + gradient**2
                )
                parameters[:, active] = (
                    active_params - learning_rates * gradient / np.sqrt(sum_squares)
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean loss gradient for their weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        sizes = np.diff(rows.offsets)
        weight_grads = (
            np.repeat((probabilities - labels) / len(labels), sizes) * rows.values
        )
        entry_grads = [
            weight_grads,
            *((np.repeat(sums, sizes, axis=1) - terms) * weight_grads),
        ]
        active, inverse = np.unique(rows.features, return_inverse=True)
        return active, np.array(
            [np.bincount(inverse, grads) for grads in entry_grads], np.float32
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sum_rows(terms)
        pairwise = ((sums**2).sum(axis=0) - rows.sum_rows((terms**2).sum(axis=0))) / 2
        logits = rows.sum_rows(self.weights[rows.features] * rows.values) + pairwise
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), terms, sums
