"""Optimizers and numerical helpers for training the models in this package."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def zero_parameters(shapes: Shapes) -> np.ndarray:
    """Allocate a flat, zero-initialized vector that holds arrays of all the given shapes."""
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def named_views(flat: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split a flat vector into named, reshaped views that share its memory."""
    parts = np.split(
        flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{name: p.reshape(shapes[name]) for name, p in zip(shapes, parts)}
    )


def softmax_columns(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column of logits, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step using ``gradient``."""
        self._steps += 1
        # Moments are stored as decayed sums, with their scale factors folded into the step size.
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += (update := gradient * gradient)
        np.sqrt(self._square, out=update)
        update += 1e-5
        np.divide(self._mean, update, out=update)
        update *= (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.parameters -= update


class RowRmsProp:
    """Sparse, in-place RMSProp: like :class:`Adam` without momentum, with one moment per row."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self._square = np.zeros(len(table), table.dtype)
        # Writing each row as a single void scalar is much faster than writing it element-wise.
        self._rows = table.view(f"V{table.shape[1] * table.itemsize}")[:, 0]

    def step(
        self, row_indices: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one optimization step to the rows at ``row_indices``, which must be unique."""
        width = gradient.shape[1]
        mean_sq = np.einsum("ij,ij->i", gradient, gradient) / width
        self._square[row_indices] = mean_sq = (
            0.99 * self._square.take(row_indices) + 0.01 * mean_sq
        )
        update = (
            (learning_rate / (np.sqrt(mean_sq) + 1e-9))
            .repeat(width)
            .reshape(gradient.shape)
        )
        update *= gradient
        updated_rows = self.table.take(row_indices, axis=0)
        updated_rows -= update
        self._rows.put(row_indices, updated_rows.view(self._rows.dtype))


class RowGradientAccumulator:
    """Sums sparse gradients by row index, without sorting or scanning unused rows."""

    def __init__(self, n_rows: int):
        self._slots = np.empty(n_rows, np.int32)

    def of(
        self, row_indices: np.ndarray, gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique ``row_indices`` and the sum of ``gradients`` for each."""
        # Each row's slot retains one occurrence as its representative; duplicates are added to it.
        self._slots[row_indices] = positions = np.arange(
            len(row_indices), dtype=np.int32
        )
        unique_mask = self._slots.take(row_indices) == positions
        unique_pos = np.flatnonzero(unique_mask)
        duplicate_pos = np.flatnonzero(~unique_mask)
        unique_rows = row_indices.take(unique_pos)
        sums = gradients.take(unique_pos, axis=0)
        self._slots[unique_rows] = positions[: len(unique_pos)]
        # For an even width, view the data as complex numbers to add two columns at a time.
        dtype = (
            gradients.dtype
            if gradients.shape[1] % 2
            else np.result_type(gradients, np.complex64)
        )
        addends = gradients.take(duplicate_pos, axis=0).view(dtype)
        offsets = (
            self._slots.take(row_indices.take(duplicate_pos)).astype(np.intp)
            * addends.shape[1]
        )
        flat_indices = offsets[:, None] + np.arange(addends.shape[1])
        np.add.at(sums.view(dtype).ravel(), flat_indices.ravel(), addends.ravel())
        return unique_rows, sums


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression and return the intercept followed by the coefficients.

    Labels are smoothed as in Platt (1999), so separable data still yields finite coefficients.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = 1e-6 * np.eye(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + ridge
        newton_step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        coefs = min(
            (coefs - newton_step * step_size for step_size in (1, 0.25, 0.05, 0)),
            key=loss,
        )
    return coefs
