"""A second-order factorization machine (Rendle, 2010) for sparse rows, with logistic loss."""

from typing import NamedTuple

import numpy as np

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)

_BATCH_ROWS = 32
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
# Prevents AdaGrad from taking a full step for a feature based on a single row.
_INITIAL_ACCUMULATOR = 1e-3


class SparseRows(NamedTuple):
    """Rows in CSR format. Row i has distinct `features` and their `values` at `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        offsets = sizes_to_offsets(sizes)
        entry_idx = np.repeat(self.bounds[indices], sizes) + segment_positions(offsets)
        return SparseRows(self.features[entry_idx], self.values[entry_idx], offsets)


class Machine(NamedTuple):
    """Model parameters, one column per feature: the linear weight in row 0, then latent factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rank: int) -> "Machine":
        """Initialize with zero weights and small random factors, as zero factors get no gradient."""
        factors = np.random.default_rng(0).normal(0, 0.01, (rank, n_features))
        return cls(np.vstack([np.zeros(n_features), factors]).astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability that each row's label is 1.

        All pairwise feature interactions are computed in linear time: for each factor, the sum over
        pairs is half the difference between the squared sum and the sum of squares.
        """
        weights, *factors = self.parameters
        logits = segment_sums(weights[rows.features] * rows.values, rows.bounds)
        for factor in factors:
            terms = factor[rows.features] * rows.values
            logits += (
                segment_sums(terms, rows.bounds) ** 2
                - segment_sums(terms**2, rows.bounds)
            ) / 2
        return (1 + np.tanh(logits / 2)) / 2

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features in `rows` and the gradient of the mean loss for their parameters."""
        row_idx = segment_ids(rows.bounds)
        weight_grad = ((self.probabilities(rows) - labels) / len(labels))[
            row_idx
        ] * rows.values
        grads = [weight_grad]
        for factor in self.parameters[1:]:
            terms = factor[rows.features] * rows.values
            grads.append(
                weight_grad * (segment_sums(terms, rows.bounds)[row_idx] - terms)
            )
        features, inverse = np.unique(rows.features, return_inverse=True)
        return features, np.array([np.bincount(inverse, grad) for grad in grads])

    def trained(
        self, rows: SparseRows, labels: np.ndarray, n_steps: int, seed: int
    ) -> "Machine":
        """Return a copy of the model trained for `n_steps` of AdaGrad on random mini-batches."""
        model = Machine(self.parameters.copy())
        accumulator = np.full_like(self.parameters, _INITIAL_ACCUMULATOR)
        for batch in np.random.default_rng(seed).integers(
            len(labels), size=(n_steps, _BATCH_ROWS)
        ):
            features, grads = model.gradient(rows.take(batch), labels[batch])
            grads += _WEIGHT_DECAY * model.parameters[:, features]
            accumulator[:, features] = sum_squares = accumulator[:, features] + grads**2
            model.parameters[:, features] -= (
                _LEARNING_RATE * grads / np.sqrt(sum_squares)
            )
        return model
