"""Training history without hindsight, and the forecasts tested on it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from accountpulse.operators import forecast


def _newton(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    b, ridge = np.zeros(x.shape[1]), np.diag([*np.ones(x.shape[1] - 1), 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(c * (x.T * (w * p * (1 - p))) @ x + ridge, c * x.T @ (w * (p - y)) + ridge @ b)
    return b


def _auc(y: np.ndarray, p: np.ndarray) -> float | None:
    wins = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    return float(wins.mean()) if wins.size else None


def test_groups_are_fitted_as_if_alone(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2)) * [1, 5]
    y, group, w = (rng.random(600) < 1 / (1 + np.exp(-3 * x[:, 0]))).astype(int), rng.integers(3, size=600), rng.random(600) + 0.5
    rows = [(int(g), *map(float, v), int(t), float(u)) for g, v, t, u in zip(group, x, y, w)]
    fitted = forecast.fit_logistic_groups(spark.createDataFrame(rows, "g int, a double, b double, y int, w double"), "g", ["a", "b"], "y", "w")
    for g in range(3):
        mine = group == g
        assert np.allclose(fitted[g], _newton(x[mine], y[mine], w[mine], 0.5), atol=1e-7)
