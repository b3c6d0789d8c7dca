"""Logistic regression for training classifiers on a bounded sample before Spark applies them to a corpus."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 500
_LBFGS_HISTORY_SIZE = 12
# Keeps the bias finite when all examples belong to one class.
_BIAS_PENALTY = 0.01


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with the subset of the NumPy interface needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        """Return the transposed matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        new_entries = np.arange(n_rows), np.full(n_rows, n_cols), values
        return SparseMatrix(
            *(np.concatenate(pair) for pair in zip(self, new_entries)),
            (n_rows, n_cols + 1),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class LinearModel(NamedTuple):
    """A linear model with one weight per feature and a bias term."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the log odds of the positive class for each row of features."""
        return features.dot(self.weights) + self.bias

    def probability(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the probability of the positive class for each row of features."""
        return sigmoid(self.log_odds(features))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    penalty: float,
    usable: np.ndarray | None = None,
) -> LinearModel:
    """Fit an L2-regularized logistic regression model to 0/1 labels.

    Rows with a NaN label are ignored, and features excluded by the ``usable`` mask get zero weight.
    If no rows are labeled, the model predicts a probability of 0.5 for every input.
    """
    is_labeled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    trainable_mask = np.append(
        np.ones(features.shape[1]) if usable is None else usable, 1
    )
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = LinearModel(params[:-1], params[-1]).log_odds(features)
        errors = is_labeled * (sigmoid(log_odds) - targets)
        loss = (
            is_labeled @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalties @ params**2 / 2
        )
        return loss, trainable_mask * (
            np.append(features.transpose().dot(errors), errors.sum())
            + penalties * params
        )

    fitted_params = _minimize_lbfgs(loss_and_gradient, np.zeros(len(trainable_mask)))
    return LinearModel(fitted_params[:-1], float(fitted_params[-1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-9 * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(1.0, np.linalg.norm(vector))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
