"""A second-order factorization machine for sparse rows (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matinee.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    segment_sums,
)
from matinee.llm.training import sigmoid

_STEPS, _BATCH_ROWS = 1000, 32
_RATE, _PENALTY, _START_SPREAD = 1.0, 1e-3, 0.02


class SparseRows(NamedTuple):
    """A CSR matrix with column indices in `features`, non-zero `values` and row `offsets`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )


@dataclass
class FactorizationMachine:
    """The margin is `bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j`, where v is `factors`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimize logistic loss with mini-batch SGD. Empty input returns an all-zero model."""
        model = cls(
            0.0,
            np.zeros(num_features, np.float32),
            np.zeros((num_features, rank), np.float32),
        )
        if not len(labels):
            return model
        rng = np.random.default_rng(seed)
        active_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[active_features] = rng.normal(
            0, _START_SPREAD, (len(active_features), rank)
        )
        for step in range(_STEPS):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            model._descend(rows.take(batch), labels[batch], _RATE * (1 - step / _STEPS))
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's margin in time linear in its number of non-zero features."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, with the pairwise term as (square of sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        sum_squares = segment_sums(np.einsum("ij,ij->i", terms, terms), rows.offsets)
        linear = segment_sums(
            self.weights.take(rows.features) * rows.values, rows.offsets
        )
        return (
            self.bias + linear + ((sums**2).sum(axis=1) - sum_squares) / 2,
            terms,
            sums,
        )

    def _descend(
        self, rows: SparseRows, labels: np.ndarray, learning_rate: float
    ) -> None:
        margins, terms, sums = self._forward(rows)
        errors = (sigmoid(margins) - labels) / len(labels)
        row_indices = offsets_to_row_indices(rows.offsets)
        weighted_errors = errors[row_indices] * rows.values
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        per_factor_gradients = [
            np.bincount(inverse, weighted_errors * other_terms)
            for other_terms in (sums[row_indices] - terms).T
        ]
        factor_gradient = np.stack(per_factor_gradients, axis=1)
        # Clip the gradient: the pairwise term is quadratic, so one large step could diverge.
        factor_gradient /= max(1, np.linalg.norm(factor_gradient))
        self.bias -= learning_rate * float(errors.sum())
        for params, gradient in (
            (self.weights, np.bincount(inverse, weighted_errors)),
            (self.factors, factor_gradient),
        ):
            params[active_features] -= learning_rate * (
                gradient + _PENALTY * params[active_features]
            )
