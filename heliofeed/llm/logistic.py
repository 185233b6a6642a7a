"""Multinomial logistic regression for training classifiers on bounded, in-memory samples."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_ENTRY_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports transpose and multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def dtype(self) -> np.dtype:
        return self.values.dtype

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], dense.shape[1]))
        dense_columns = np.ascontiguousarray(dense.T)
        for start in range(0, len(self.values), _ENTRY_CHUNK_SIZE):
            chunk = slice(start, start + _ENTRY_CHUNK_SIZE)
            rows = self.rows[chunk].astype(np.intp)
            columns = self.columns[chunk].astype(np.intp)
            for product_column, dense_column in zip(product.T, dense_columns):
                product_column += np.bincount(
                    rows,
                    self.values[chunk] * dense_column.take(columns),
                    len(product_column),
                )
        return product


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    num_classes: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (features by classes) and biases that minimise log loss plus an L2 ``penalty``."""
    one_hot = np.eye(num_classes)[labels]
    # Regularise the biases only enough to keep them finite when a class has no examples.
    l2_strength = np.append(np.full(features.shape[1], penalty), 1e-2)[:, None]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        probs = softmax(features @ params[:-1].astype(features.dtype) + params[-1])
        errors = probs - one_hot
        loss = (
            -np.log(probs[one_hot > 0] + 1e-300).sum()
            + (l2_strength * params**2).sum() / 2
        )
        weight_gradient = features.transpose() @ errors.astype(features.dtype)
        gradient = np.vstack([weight_gradient, errors.sum(axis=0)])
        return loss, gradient + l2_strength * params

    fitted_params = minimise(
        loss_and_gradient, np.zeros((features.shape[1] + 1, num_classes))
    )
    return fitted_params[:-1], fitted_params[-1]


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * np.vdot(gradient, step):
                break
            step /= 2
        if np.vdot(step, new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= _TOLERANCE * max(value, 1)
        params = params + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
