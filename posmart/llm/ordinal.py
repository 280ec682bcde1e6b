"""Cumulative-link (proportional odds) regression: P(grade > k) = sigmoid(score - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_MEMORY = 10
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a matrix whose ``[row, k]`` entry is P(grade > k) for that row."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by L2-penalised maximum likelihood and return the shared feature weights and increasing thresholds.

    ``grades`` must be zero-based with no gaps. The thresholds are parameterised as the first
    threshold and the logarithms of the successive differences, which keeps them ordered.
    """
    rows, columns, values, n_features = features
    exceedance_rates = 1 - np.cumsum(np.bincount(grades, sample_weights))[:-1] / max(
        sample_weights.sum(), 1
    )
    if not len(exceedance_rates):
        return np.zeros(n_features), exceedance_rates

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = np.bincount(rows, values * weights[columns], len(grades))
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability.
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        grad_lower = sample_weights * (_sigmoid(lower) + (1 - gap_factor) / gap_factor)
        grad_upper = sample_weights * (
            -_sigmoid(-upper) - (1 - gap_factor) / gap_factor
        )
        grad_cutpoints = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.array(
            [1, *np.diff(cutpoints[1:-1])]
        )
        grad_weights = penalty * weights - np.bincount(
            columns, values * (grad_lower + grad_upper)[rows], n_features
        )
        return (
            sample_weights @ losses + penalty * weights @ weights / 2,
            np.concatenate([grad_weights, grad_gaps]),
        )

    init_thresholds = np.log(1 / exceedance_rates - 1)
    solution = _minimise_lbfgs(
        loss_and_gradient,
        np.concatenate(
            [
                np.zeros(n_features),
                init_thresholds[:1],
                np.log(np.diff(init_thresholds)),
            ]
        ),
    )
    return solution[:n_features], unpack_thresholds(solution)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_MEMORY)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(abs(loss), 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ vector) / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + (alpha - (grad_delta @ vector) / (step @ grad_delta)) * step
    return vector
