"""A two-parameter logistic curve from scores to probabilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    slope: float
    offset: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -40, 40)))


def fit_logistic(x: np.ndarray, label: np.ndarray, penalty: float = 1e-3) -> Logistic:
    """Newton's method on the penalised likelihood; without both labels, the prior alone."""
    good, n = float(label.sum()), len(label)
    prior = np.log((good + 0.5) / (n - good + 0.5))
    if not 0 < good < n:
        return Logistic(0.0, prior)
    centre, spread = x.mean(), x.std() or 1.0
    design = np.stack([(x - centre) / spread, np.ones(n)], 1)
    weights = np.array([0.0, prior])
    loss = lambda w: np.logaddexp(0, design @ w).sum() - (design @ w)[label == 1].sum() + penalty * n * w[0] ** 2 / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (p - label) + [penalty * n * weights[0], 0]
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag([penalty * n, 1e-9])
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-4 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(weights[0] / spread, weights[1] - weights[0] * centre / spread)
