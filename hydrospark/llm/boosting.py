"""Gradient-boosted trees for small tables, trained on the driver and applied in tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting of complete trees with shared cut points.

    A tree of depth d is d (feature, cut) pairs for each node in level order and
    one value for each leaf.
    """

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    cuts: list[np.ndarray] = field(default_factory=list)
    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    base: float = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0.03, 0.97, 24))) for column in x.T]
        bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(self.cuts, x.T, strict=True)], 1)
        width = 26
        self.base = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        total = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            slope, weight = y - p, p * (1 - p)
            inner = (1 << self.depth) - 1
            feature, cut, leaf = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
            for level in range(self.depth):
                first = (1 << level) - 1
                best = np.full(1 << level, 1e-9)
                place = np.full(1 << level, width)
                for f in range(x.shape[1]):
                    cell = leaf * width + bins[:, f]
                    g, h = (np.cumsum(np.bincount(cell, v, width << level).reshape(-1, width), 1) for v in (slope, weight))
                    fit = lambda a, b: a * a / (b + 1.0)
                    gain = fit(g, h) + fit(g[:, -1:] - g, h[:, -1:] - h) - fit(g[:, -1:], h[:, -1:])
                    gain[:, len(self.cuts[f]) :] = 0
                    at = gain.argmax(1)
                    better = gain[np.arange(len(at)), at] > best
                    best[better] = gain[better, at[better]]
                    place[better] = at[better]
                    feature[first:][: 1 << level][better] = f
                    cut[first:][: 1 << level][better] = self.cuts[f][at[better]]
                right = bins[np.arange(len(y)), feature[first + leaf]] > place[leaf]
                leaf = 2 * leaf + right
            value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1.0)
            self.nodes.append((feature, cut, value))
            total += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in self.nodes:
            leaf = np.zeros(len(x), int)
            for level in range(self.depth):
                node = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (x[rows, feature[node]] > cut[node])
            total += value[leaf]
        return 1 / (1 + np.exp(-total))
