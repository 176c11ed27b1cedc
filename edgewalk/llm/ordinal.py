"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one weight vector: ``P(grade > j) = sigmoid(weights . x - thresholds[j])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def subset(self, row_mask: np.ndarray) -> SparseRows:
        """Select the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return SparseRows(
            row_mask.sum(),
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def scaled(self, scales: np.ndarray) -> SparseRows:
        """Multiply each column by its scale, dropping columns whose scale is 0."""
        entry_mask = (scales != 0)[self.columns]
        new_indices = np.cumsum(scales != 0) - 1
        columns = self.columns[entry_mask]
        return SparseRows(
            self.count,
            self.rows[entry_mask],
            new_indices[columns],
            self.values[entry_mask] * scales[columns],
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``n_features`` weights and increasing thresholds by L2-penalized maximum likelihood.

    ``labels`` must encode the grades as consecutive integers from 0, with at least two classes.
    """
    n_thresholds = labels.max()

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        # Fit the gaps in log space to keep the thresholds ordered.
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        bounds = np.r_[-np.inf, decode_thresholds(params), np.inf]
        scores = features.times(weights)
        p_at_least = sigmoid(scores - bounds[labels])
        p_above = sigmoid(scores - bounds[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        lower_grad = p_at_least * (1 - p_at_least) / likelihood
        upper_grad = p_above * (1 - p_above) / likelihood
        weight_grad = np.bincount(
            features.columns,
            features.values * (upper_grad - lower_grad)[features.rows],
            n_features,
        )
        threshold_grad = (
            np.bincount(labels, lower_grad)[1:] - np.bincount(labels, upper_grad)[:-1]
        )
        threshold_param_grad = (
            np.cumsum(threshold_grad[::-1])[::-1]
            * np.r_[1, np.exp(params[1:n_thresholds])]
        )
        total_loss = penalty / 2 * np.square(weights).sum() - np.log(likelihood).sum()
        return total_loss / len(labels), np.r_[
            threshold_param_grad, weight_grad + penalty * weights
        ] / len(labels)

    best_params = minimize(loss, np.zeros(n_thresholds + n_features))
    return best_params[n_thresholds:], decode_thresholds(best_params)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``loss`` with L-BFGS, starting at ``params``; ``loss`` returns (value, gradient)."""
    value, gradient = loss(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(params + step))[0] > value + 1e-4 * _dot(gradient, step):
            step /= 2
        if _dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (value, gradient) = value - trial[0], params + step, trial
        if improvement < _CONVERGENCE_TOLERANCE:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; BLAS thread pool overhead dominates at this size."""
    return np.einsum("i,i", left, right)
