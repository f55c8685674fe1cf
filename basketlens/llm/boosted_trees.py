"""Gradient-boosted trees on binned features, kept as flat arrays for vectorised scoring."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Complete trees of equal depth: row t of each array is tree t, inner nodes in breadth-first order."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by the logistic loss.

    Without rows, or with one label only, the result scores every row by the
    (smoothed) share of label 1.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if n == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    score, out = np.full(n, base), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cells = (node - first) * BINS
            g = np.stack([np.bincount(cells + b, gradient, count * BINS) for b in binned]).reshape(width, count, BINS)
            h = np.stack([np.bincount(cells + b, weight, count * BINS) for b in binned]).reshape(width, count, BINS)
            gl, hl = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            ga, ha = g.sum(2)[:, :, None], h.sum(2)[:, :, None]
            gain = gl**2 / (hl + ridge) + (ga - gl) ** 2 / (ha - hl + ridge) - ga**2 / (ha + ridge)
            for k in range(count):
                f, b = np.unravel_index(gain[:, k].argmax(), gain[:, k].shape)
                if gain[f, k, b] > 1e-9 and b < len(edges[f]):
                    features[first + k], thresholds[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        score += leaves[leaf]
        for held, new in zip(out, (features, thresholds, leaves)):
            held.append(new)
    return Trees(*map(np.array, out), base)
