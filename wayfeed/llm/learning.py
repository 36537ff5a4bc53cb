"""Sparse gradient updates for the conditional random fields."""

from __future__ import annotations

import numpy as np
import pandas as pd


class Adagrad:
    """An in-place optimizer whose per-weight step size decays as squared gradients accumulate (Duchi et al., 2011)."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights, self._rate = weights, rate
        self._squares = np.full_like(weights, 0.1)

    def step_rows(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a gradient descent step to the given rows, summing the gradients of duplicate indices."""
        inverse_indices, unique_rows = pd.factorize(row_indices)
        row_gradients = scatter_add_rows(inverse_indices, gradients, len(unique_rows))
        self._squares[unique_rows] += row_gradients**2
        self._weights[unique_rows] -= (
            self._rate * row_gradients / np.sqrt(self._squares[unique_rows])
        )


def scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the rows of ``values`` by their target ``indices`` into a matrix with ``num_rows`` rows."""
    return np.column_stack(
        [np.bincount(indices, column, num_rows) for column in values.T]
    )
