"""Histogram gradient-boosted trees for two classes, on numpy arrays.

Feature values are put in bins once.  A tree grows level by level: for each
node, sums of gradients by feature and bin give the best split.  All trees
have the same depth and lie in flat arrays, so many rows walk down a tree
together, one step at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    base: float
    feature: np.ndarray   # tree x inner node
    above: np.ndarray     # tree x inner node: a larger value goes right
    leaf: np.ndarray      # tree x leaf

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        each = np.arange(len(rows))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > above[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 100, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_weight: float = 2.0, penalty: float = 1.0) -> Trees:
    """Fit on rows x features; without rows every score is 0.5, with one
    label only it is close to that label."""
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    inner = 2 ** depth - 1
    if len(np.unique(labels)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    above = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not trees:
        return Trees(base, feature, above, leaf)
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    cells = (codes + bins * np.arange(width)).astype(np.int64)
    total = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cells).reshape(-1)
            g, h = (np.bincount(at, np.repeat(w, width), many * width * bins).reshape(many, width, bins) for w in (slope, curve))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
            gain = (left_g ** 2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty)
                    - all_g ** 2 / (all_h + penalty))
            gain[(left_h < least_weight) | (all_h - left_h < least_weight)] = 0
            best = gain.reshape(many, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], above[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > above[t, node])
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, curve, inner + 1)
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t, node - inner]
    return Trees(base, feature, above, leaf)
