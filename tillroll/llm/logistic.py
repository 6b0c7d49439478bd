"""Logistic regression on a training set of bounded size."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 40
_TOLERANCE = 1e-2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Features:
    """Feature matrix with ``n_sparse`` sparse columns in coordinate (COO) format, followed by dense columns."""

    dense: np.ndarray
    n_sparse: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "Features":
        empty_indices = np.empty(0, np.int64)
        return cls(dense, 0, empty_indices, empty_indices, np.empty(0))

    @property
    def width(self) -> int:
        return self.n_sparse + self.dense.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sparse = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse + np.einsum("rc,c->r", self.dense, weights[self.n_sparse :])

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, ``X.T @ row_weights``."""
        sparse = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.n_sparse
        )
        return np.concatenate((sparse, np.einsum("rc,r->c", self.dense, row_weights)))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimize log loss plus ``l2_penalty / 2 * ||weights - prior||^2``.

    ``targets`` are probabilities, and ``sample_weights`` scales each row's loss. Uses Newton's method,
    halving any step that would increase the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.scores(weights)
        log_loss = np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        predicted = sigmoid(features.scores(weights))
        gradient = features.totals(
            sample_weights * (predicted - targets)
        ) + l2_penalty * (weights - prior)
        curvature = sample_weights * predicted * (1 - predicted)
        return _solve_conjugate_gradient(
            lambda v: features.totals(curvature * features.scores(v)) + l2_penalty * v,
            -gradient,
        )

    best_weights = np.zeros(features.width) + prior
    best_loss = compute_loss(best_weights)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(best_weights)
        while (new_loss := compute_loss(best_weights + step)) > best_loss:
            step /= 2
        best_weights = best_weights + step
        improvement = best_loss - new_loss
        best_loss = new_loss
        if improvement < _TOLERANCE:
            break
    return best_weights
