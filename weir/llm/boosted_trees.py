"""Gradient-boosted trees on binned features, for yes-or-no labels.

Training looks only at histograms of bin counts.  The trees have one fixed depth and lie
in flat arrays, node k's children at 2k+1 and 2k+2, so numpy walks all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    """Per tree and inner node a feature and the value above which rows go right; per tree and leaf a score."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of x."""
        rows, inner = np.arange(len(x)), self.features.shape[1]
        total = np.full(len(x), self.start)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smooth: float = 5.0) -> TreeModel:
    """Fit to rows x with labels y.  ``smooth`` shrinks the scores of leaves that few rows reach.

    With no rows, or one label only, the model gives every row the same score.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], 1) if n else np.zeros((0, width), np.int64)
    inner, total = 2**depth - 1, np.full(n, start)
    model = TreeModel(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            chosen = np.full((count, 2), -1)
            for f in range(width):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, w, count * bins).reshape(count, bins).cumsum(1) for w in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                gain = gain[:, : len(edges[f])]
                top = gain.argmax(1)
                better = gain[np.arange(count), top] > best
                best = np.where(better, gain[np.arange(count), top], best)
                chosen[better] = np.stack([np.full(count, f), top], 1)[better]
            for k, (f, b) in enumerate(chosen):
                if f >= 0:
                    model.features[tree, first + k], model.cuts[tree, first + k] = f, edges[f][b]
            f, b = chosen[node - first].T
            right = (f >= 0) & (binned[np.arange(n), np.maximum(f, 0)] > b)
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.leaves[tree] = rate * g / (h + smooth)
        total += model.leaves[tree][leaf]
    return model
