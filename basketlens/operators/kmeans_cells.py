"""k-means of the weighted cells that summarise a point set.

On one feature the optimum is exact: optimal clusters are contiguous runs of
the sorted values, found for every number of clusters by dynamic programming
over prefix sums (Wang and Song, "Ckmeans.1d.dp", The R Journal 3(2), 2011).
On several features, clusters are added one at a time: the next centre is
tried at the cells that would gain most from it, and the best trial stays.
"""

from __future__ import annotations

import numpy as np

# Places tried for each new centre on several features.
TRIALS = 24
MAX_STEPS = 100


def cluster_cells(means: np.ndarray, weight: np.ndarray, max_k: int) -> list[tuple[np.ndarray, float]]:
    """For k = 1..max_k: the cluster index of every cell, and the cost.

    ``means`` has one row per cell.  With fewer cells than k, each has its own cluster.
    """
    if means.shape[1] > 1:
        return _added_clusters(means, weight, max_k)
    order = np.argsort(means[:, 0], kind="stable")
    fits = []
    for labels, cost in optimal_partitions_1d(means[order, 0], weight[order], max_k):
        back = np.empty_like(labels)
        back[order] = labels
        fits.append((back, cost))
    return fits


def optimal_partitions_1d(x: np.ndarray, w: np.ndarray, max_k: int) -> list[tuple[np.ndarray, float]]:
    """Exact weighted k-means of sorted ``x`` for k = 1..max_k: (cluster index per value, cost)."""
    m = len(x)
    cw = np.concatenate([[0.0], np.cumsum(w)])
    cs = np.concatenate([[0.0], np.cumsum(w * x)])
    cq = np.concatenate([[0.0], np.cumsum(w * x * x)])
    # best[j]: least cost of the first j values in c clusters; cuts[c - 1][j]: where the last one starts.
    best = np.concatenate([[0.0], np.full(m, np.inf)])
    cuts, fits = [], []
    for c in range(1, min(max_k, m) + 1):
        following, cut = np.full(m + 1, np.inf), np.zeros(m + 1, dtype=np.int64)
        for j in range(c, m + 1):
            i = slice(c - 1, j)
            run = cs[j] - cs[i]
            total = best[i] + np.maximum(cq[j] - cq[i] - run * run / (cw[j] - cw[i]), 0.0)
            at = int(np.argmin(total))
            following[j], cut[j] = total[at], c - 1 + at
        best = following
        cuts.append(cut)
        labels, j = np.zeros(m, dtype=np.int64), m
        for cluster in range(c - 1, -1, -1):
            i = cuts[cluster][j]
            labels[i:j] = cluster
            j = i
        fits.append((labels, within_cluster_cost(x[:, None], w, labels)))
    return fits + fits[-1:] * (max_k - len(fits))


def within_cluster_cost(x: np.ndarray, w: np.ndarray, labels: np.ndarray) -> float:
    """Weighted sum of squared distances of the rows of ``x`` to their cluster means."""
    total = 0.0
    for c in np.unique(labels):
        mine, weight = x[labels == c], w[labels == c]
        # Taken from the first row, so that equal rows cost exactly 0.
        mine = mine - mine[0]
        total += float(weight @ ((mine - weight @ mine / weight.sum()) ** 2).sum(axis=1))
    return total


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _settled(x: np.ndarray, w: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Centres moved to the means of their cells until the labels stay: (centres, labels, cost)."""
    labels = None
    for _ in range(MAX_STEPS):
        now = _squared_distances(x, centres).argmin(axis=1)
        if labels is not None and (now == labels).all():
            break
        labels = now
        size = np.bincount(labels, w, len(centres))
        sums = np.stack([np.bincount(labels, w * column, len(centres)) for column in x.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
    return centres, labels, within_cluster_cost(x, w, labels)


def _added_clusters(x: np.ndarray, w: np.ndarray, max_k: int) -> list[tuple[np.ndarray, float]]:
    centres, labels, cost = _settled(x, w, np.average(x, axis=0, weights=w)[None, :])
    fits = [(labels, cost)]
    for k in range(2, max_k + 1):
        if k >= len(x):
            fits.append((np.arange(len(x)), 0.0))
            continue
        nearest = _squared_distances(x, centres).min(axis=1)
        # Gain of a centre at a cell: how much closer it brings the others,
        # judged for the cells that cost most now.
        costly = np.argsort(-(w * nearest), kind="stable")[: 16 * TRIALS]
        gain = w @ np.maximum(nearest[:, None] - _squared_distances(x, x[costly]), 0.0)
        # The best places often lie side by side: take every 16th as well.
        ranked = costly[np.argsort(-gain, kind="stable")]
        trials = np.unique(np.concatenate([ranked[: TRIALS // 3], ranked[::16]]))
        best = min((_settled(x, w, np.vstack([centres, x[t]])) for t in trials), key=lambda fit: fit[2])
        if best[2] < cost:
            centres, labels, cost = best
        fits.append((labels, cost))
    return fits
