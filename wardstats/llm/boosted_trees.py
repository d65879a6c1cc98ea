"""Gradient-boosted trees with monotonic constraints, held as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth.

    Row t of ``feature`` and ``threshold`` holds tree t's inner nodes in heap
    order; a row goes right where its value exceeds the threshold.  ``value``
    holds the leaves, as log-odds.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """P(label = 1) of each row, all rows stepping down a tree together."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, shrink: float = 5.0) -> Trees:
    """Fit log-loss boosting to 0/1 labels.

    ``direction`` has one entry per feature: 1 if the score may only rise with
    it, -1 if it may only fall, 0 if free.  A split against its feature's
    direction is refused, and a split on a constrained feature bounds both
    sides by its midpoint, so the order holds below it too.  With no rows, or
    one label only, no tree splits and every score is the smoothed share.
    """
    count, width = rows.shape
    share = (labels.sum() + 1) / (count + 2)
    inner = 2 ** depth - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), dtype=np.int64),
                  np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if count == 0 or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, j]) for j, c in enumerate(cuts)], axis=1)
    total = np.full(count, model.start)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(count, dtype=np.int64)
        for parent in range(inner):
            here = np.flatnonzero(node == parent)
            left, right = 2 * parent + 1, 2 * parent + 2
            low[[left, right]], high[[left, right]] = low[parent], high[parent]
            node[here] = left
            best = 1e-6
            for j, cut in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[here, j], slope[here], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[here, j], curve[here], len(cut) + 1))
                a = np.clip(g[:-1] / (h[:-1] + shrink), low[parent], high[parent])
                b = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + shrink), low[parent], high[parent])
                whole = np.clip(g[-1] / (h[-1] + shrink), low[parent], high[parent])
                gain = (_gain(g[:-1], h[:-1] + shrink, a)
                        + _gain(g[-1] - g[:-1], h[-1] - h[:-1] + shrink, b)
                        - _gain(g[-1], h[-1] + shrink, whole))
                gain[direction[j] * (b - a) < 0] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, feature[parent], threshold[parent] = gain[k], j, cut[k]
                    if direction[j]:
                        middle = (a[k] + b[k]) / 2
                        low[[left, right]] = (low[parent], middle) if direction[j] > 0 else (middle, low[parent])
                        high[[left, right]] = (middle, high[parent]) if direction[j] > 0 else (high[parent], middle)
                    else:
                        low[[left, right]], high[[left, right]] = low[parent], high[parent]
            node[here] += rows[here, feature[parent]] > threshold[parent]
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaves = rate * np.clip(g / (h + shrink), low[inner:], high[inner:])
        total += leaves[node - inner]
        grown.append((feature, threshold, leaves))
    return Trees(model.start, *(np.stack(part) for part in zip(*grown)))


def _gain(slope: np.ndarray, curve: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Twice the drop in loss of a leaf with this value."""
    return 2 * slope * value - curve * value ** 2
