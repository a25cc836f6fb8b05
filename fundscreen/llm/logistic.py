"""Logistic regression over sparse features and a bounded number of rows."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class SparseRows:
    """A matrix kept as its cells other than zero; each row is given as {column: value}."""

    def __init__(self, rows: Iterable[dict[int, float]], width: int):
        at, columns, values, self.height, self.width = array("q"), array("q"), array("d"), 0, width
        for row in rows:
            at.extend([self.height] * len(row))
            columns.extend(row)
            values.extend(row.values())
            self.height += 1
        self.at, self.columns, self.values = np.array(at, "i8"), np.array(columns, "i8"), np.array(values, "f8")

    def times(self, weights: np.ndarray) -> np.ndarray:
        """A sum for each row, with a weight for each column."""
        return np.bincount(self.at, self.values * weights[self.columns], self.height)

    def summed(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """A sum for each column, with a weight for each row."""
        return np.bincount(self.columns, self.values**power * weights[self.at], self.width)


def solve(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray) -> np.ndarray:
    """x with ``product(x) = right``, by conjugate gradients; the matrix behind ``product`` is never built."""
    x, rest = np.zeros(len(right)), right.copy()
    direction = scaled = rest / diagonal
    size = rest @ scaled
    least = size * 1e-16
    for _ in range(10 * len(right)):
        if size <= least:
            break
        image = product(direction)
        length = size / (direction @ image)
        x, rest = x + length * direction, rest - length * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return x


def fit(features: SparseRows, labels: np.ndarray, ridge: float, equal: SparseRows | None = None, pull: float = 0.0) -> np.ndarray:
    """Weights by Newton's method; the last feature is the constant and is not shrunk.

    Rows of ``equal`` are differences between two versions of a text whose scores should be
    the same; ``pull`` weighs the squared change of the logit. Memory grows with the cells
    other than zero, not with the square of the number of features.
    """
    shrink = np.full(features.width, ridge)
    shrink[-1] = 1e-6
    equal = equal or SparseRows([], features.width)
    fixed = lambda w: shrink * w + 2 * pull * equal.summed(equal.times(w))
    fixed_diagonal = shrink + 2 * pull * equal.summed(np.ones(equal.height), 2)
    weights = np.zeros(features.width)
    for _ in range(25):
        p = sigmoid(features.times(weights))
        gradient = features.summed(p - labels) + fixed(weights)
        spread = p * (1 - p) + 1e-9
        curved = lambda w: features.summed(spread * features.times(w)) + fixed(w)
        step = solve(curved, features.summed(spread, 2) + fixed_diagonal, gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights
