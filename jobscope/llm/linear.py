"""Logistic regression on a bounded sample, small enough for one process."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                 penalty: float = 1.0, steps: int = 12,
                 others: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method with an L2 penalty.

    With labels of one kind only, the intercept says so and the rest stays near zero.
    ``others`` stands for rows that are not at hand: coefficients, and the
    gradient and curvature of those rows' loss there (see :func:`loss_sums`).
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weight * (p - y)) + ridge * beta
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        if others is not None:
            at, slope, bend = others
            gradient = gradient + slope + bend @ (beta - at)
            curvature = curvature + bend
        step = np.linalg.solve(curvature, gradient)
        beta -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def logit(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return x @ beta[:-1] + beta[-1]


def loss_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Number of rows, and gradient and curvature (upper half) of their loss at ``beta``, as one array that adds up."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    p = sigmoid(x @ beta)
    curvature = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[len(x)], x.T @ (p - y), curvature[np.triu_indices(len(beta))]])


def as_others(sums: np.ndarray, beta: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sums of :func:`loss_sums`, each row weighing ``weight``, as :func:`fit_logistic` takes them."""
    n = len(beta)
    half = np.zeros((n, n))
    half[np.triu_indices(n)] = sums[n + 1:]
    return beta, weight * sums[1:n + 1], weight * (half + np.triu(half, 1).T)
