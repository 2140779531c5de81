"""Gradient-boosted trees for two classes, on features cut into few levels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 32


@dataclass
class Trees:
    """Complete trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    cuts: list[np.ndarray]
    feature: np.ndarray
    level: np.ndarray
    value: np.ndarray
    base: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(self.cuts)], 1).astype(np.uint8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        flat, width = self.binned(x).reshape(-1), x.shape[1]
        rows = np.arange(len(x)) * width
        out = np.full(len(x), self.base)
        depth = int(np.log2(self.value.shape[1]))
        for feature, level, value in zip(self.feature, self.level, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (flat[rows + feature[node]] > level[node])
            out += value[node - (2**depth - 1)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.25, ridge: float = 4.0) -> Trees:
    """Newton boosting of the logistic loss with histogram splits."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, LEVELS + 1)[1:-1], method="lower")) for c in x.T]
    inner, leaves, n_features = 2**depth - 1, 2**depth, x.shape[1]
    trees = Trees(cuts, np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), 255, np.uint8),
                  np.zeros((n_trees, leaves)), float(np.log(y.mean() / (1 - y.mean()))))
    bins = trees.binned(x).astype(np.int64)
    score = np.full(len(x), trees.base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for d in range(depth):
            first, width = 2**d - 1, 2**d
            best = np.full(width, 1e-6)
            for j in range(n_features):
                cell = (node - first) * LEVELS + bins[:, j]
                g, h = (np.bincount(cell, w, width * LEVELS).reshape(width, LEVELS).cumsum(1) for w in (gradient, curve))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge) - g[:, -1:]**2 / (h[:, -1:] + ridge)
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                trees.feature[t, first + better], trees.level[t, first + better] = j, at[better]
            node = 2 * node + 1 + (bins[np.arange(len(x)), trees.feature[t, node]] > trees.level[t, node])
        leaf = node - inner
        trees.value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        score += trees.value[t][leaf]
    return trees
