"""Histogram gradient-boosted trees for two classes, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth; node ``k`` has children ``2k+1`` and ``2k+2``.

    ``feature`` and ``limit`` hold the inner nodes of each tree in a row,
    ``value`` the leaves.  A row goes right where its feature exceeds the limit.
    """

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees walked at once."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Fit logistic loss by Newton steps on binned features.

    Without rows of both classes the trees are flat and only the smoothed
    share of class 1 remains.
    """
    count, features = rows.shape
    base = float(np.log((labels.sum() + 0.5) / (count - labels.sum() + 0.5)))
    inner = 2**depth - 1
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not 0 < labels.sum() < count:
        return Trees(feature, limit, value, base)
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], "left") for f in range(features)], axis=1)
    cells = binned + np.arange(features) * BINS
    margin = np.full(count, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * features * BINS + cells).ravel()
            sums = [np.bincount(at, np.repeat(x, features), width * features * BINS).reshape(width, features, BINS).cumsum(axis=2) for x in (slope, bend)]
            (g, h), (total_g, total_h) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + smooth) + (total_g - g) ** 2 / (total_h - h + smooth) - total_g**2 / (total_h + smooth)
            gain = np.where((h < 1) | (total_h - h < 1), 0, gain)[:, :, : BINS - 1].reshape(width, -1)
            best = gain.argmax(axis=1)
            useful = gain.max(axis=1) > 1e-9
            spot = first + np.arange(width)
            feature[t, spot] = best // (BINS - 1)
            limit[t, spot] = np.where(useful, cuts[best // (BINS - 1), best % (BINS - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), feature[t, node]] > limit[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (slope, bend)]
        value[t] = rate * sums[0] / (sums[1] + smooth)
        margin += value[t, leaf]
    return Trees(feature, limit, value, base)
