"""Small gradient-boosted trees, fitted from sums over rows that may be anywhere; prediction is vectorised and cheap to ship."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from loanscore.llm.linear import sigmoid

# Applies a function of features and labels to all rows, in any number of parts, and adds up the results.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


class BoostedTrees:
    """Binary classifier of full trees of a fixed depth, fitted to the log loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 24, least: float = 1.0):
        self.rounds, self.depth, self.rate, self.cuts, self.least = rounds, depth, rate, cuts, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        limits = [np.unique(np.quantile(c, self.shares())) for c in x.T] if len(x) else []
        return self.grow(limits, lambda measure: measure(x, y))

    def shares(self) -> np.ndarray:
        """The quantiles of each feature between which a tree may split."""
        return np.linspace(0, 1, self.cuts + 1)[:-1]

    def grow(self, limits: list[np.ndarray], total: Total) -> BoostedTrees:
        """Fit to rows that ``total`` measures, wherever they are. ``limits`` has for each feature where a tree may split."""
        inner = 2**self.depth - 1
        n, ones = total(lambda x, y: np.array([len(y), y.sum()]))
        self.start, self.trees = float(np.log((ones + 0.5) / (n - ones + 0.5))), []
        for _ in range(self.rounds if 0 < ones < n else 0):
            feature, limit, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
            for level in range(self.depth):
                sums = total(lambda x, y: self._sums(x, y, limits, feature, limit, level))
                for k in range(2**level):
                    node = 2**level - 1 + k
                    feature[node], limit[node], sides = self._split(sums[:, k], limits)
                    if level == self.depth - 1:
                        value[2 * k : 2 * k + 2] = sides[0] / (sides[1] + self.least) * self.rate
            self.trees.append((feature, limit, value))
        return self

    def _sums(self, x, y, limits, feature, limit, level: int) -> np.ndarray:
        """Gradients and weights, added up by node of a level, feature and cell between the limits."""
        p = self.predict(x)
        node, width = np.zeros(len(x), np.int64), max(map(len, limits)) + 1
        for _ in range(level):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        begin, size = (node - (2**level - 1)) * width, 2**level * width
        cells = [begin + np.searchsorted(cuts, c, "left") for cuts, c in zip(limits, x.T)]
        sums = np.array([[np.bincount(cell, v, size) for cell in cells] for v in (y - p, p * (1 - p))])
        return sums.reshape(2, len(limits), 2**level, width).swapaxes(1, 2)

    def _split(self, sums: np.ndarray, limits: list[np.ndarray]) -> tuple[int, float, np.ndarray]:
        """Feature and limit with the greatest gain, and the sums on both sides; an infinite limit keeps the rows together."""
        whole, left = sums[:, 0].sum(axis=1), np.cumsum(sums, axis=2)[:, :, :-1]
        score = lambda g, w: g**2 / (w + self.least)
        gain = score(*left) + score(*(whole[:, None, None] - left)) - score(*whole)
        gain[np.arange(gain.shape[1]) >= np.array([[len(cuts)] for cuts in limits])] = 0
        k, at = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[k, at] <= 1e-9:
            return 0, np.inf, np.stack([whole, np.zeros(2)], axis=1)
        return int(k), float(limits[k][at]), np.stack([left[:, k, at], whole - left[:, k, at]], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        raw = np.full(len(x), self.start)
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            raw += value[node - len(feature)]
        return sigmoid(raw)
