"""Logistic regression on a bounded sample held in one process."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, weights: np.ndarray | None = None,
                 steps: int = 30) -> np.ndarray:
    """Coefficients, the intercept last, by Newton steps on the L2-penalised log loss.

    The intercept has only a token penalty, which keeps one-class samples finite.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    weights = np.ones(len(x)) if weights is None else weights
    ridge = np.full(x.shape[1], float(penalty))
    ridge[-1] = min(penalty, 1e-2)
    beta = np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(weights @ (np.logaddexp(0.0, z) - y * z) + 0.5 * ridge @ (b * b))

    now = loss(beta)
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - y)) + ridge * beta
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        scale = 1.0
        while (after := loss(beta - scale * step)) > now and scale > 1e-6:
            scale /= 2
        if scale <= 1e-6:
            break
        beta = beta - scale * step
        if now - after < 1e-9 * max(1.0, abs(now)):
            break
        now = after
    return beta
