"""A sparse logistic model over hashed features, small enough to fit on one machine from a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Rows:
    """Sparse rows: row i has features index[start[i]:start[i+1]] with these values."""

    start: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(indexes: list[np.ndarray], values: list[np.ndarray] | None = None) -> Rows:
        start = np.cumsum([0, *map(len, indexes)])
        index = np.concatenate([np.zeros(0, np.int64), *indexes]).astype(np.int64)
        value = np.ones(len(index)) if values is None else np.concatenate([np.zeros(0), *values]).astype(float)
        return Rows(start, index, value)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(
    rows: Rows,
    target: np.ndarray,
    features: int,
    *,
    l1: float = 0.0,
    l2: float = 0.0,
    tied: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """(weights, bias) that minimise log loss against targets in 0..1, by accelerated proximal gradient.

    `tied` holds (a, b, strength): each adds strength * (w[a] - w[b])**2 / 2, which draws two weights together.
    Without rows all weights are 0; with one class only, the bias says so.
    """
    n = len(target)
    if n == 0:
        return np.zeros(features), 0.0
    owner = rows.owner()
    a, b, strength = tied or (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    # The curvature is bounded feature by feature, so that rare features take long steps and common ones short ones.
    size = np.bincount(owner, np.abs(rows.value), n)
    reach = np.bincount(rows.index, np.abs(rows.value) * size[owner], features) / n
    degree = np.bincount(a, strength, features) + np.bincount(b, strength, features)
    step = 1 / (0.25 * reach + l2 + 2 * degree + 1e-9)
    mean = np.clip(np.mean(target), 1e-3, 1 - 1e-3)
    w, bias, look, speed = np.zeros(features), float(np.log(mean / (1 - mean))), np.zeros(features), 1.0
    for _ in range(steps):
        margin = np.bincount(owner, look[rows.index] * rows.value, n)
        for _ in range(3):  # the bias alone is one-dimensional: Newton steps
            p = sigmoid(margin + bias)
            bias -= np.sum(p - target) / max(np.sum(p * (1 - p)), 1e-3 * n)
        slope = np.bincount(rows.index, rows.value * (p - target)[owner], features) / n + l2 * look
        if len(a):
            gap = strength * (look[a] - look[b])
            slope += np.bincount(a, gap, features) - np.bincount(b, gap, features)
        new = look - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * l1, 0)
        next_speed = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        look, w, speed = new + (speed - 1) / next_speed * (new - w), new, next_speed
    return w, float(bias)
