"""Gradient-boosted trees for two classes, small enough to train on the driver and to ship to every task.

Trees are complete binary trees of a fixed depth over binned features, fitted
to the logistic loss with second-order leaf values. Training reads a bounded
sample the caller chose; scoring is vectorised over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``cut`` hold the inner nodes of each tree in breadth-first order, ``leaf`` its leaf values."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        depth = inner.bit_length()
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, l2: float = 1.0
) -> BoostedTrees:
    """Boosted trees for labels ``y`` in {0, 1}. A node without a useful split sends all its rows left."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    inner = 2**depth - 1
    features, edges, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - y, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, c in enumerate(cuts):
                size = len(c) + 1
                cell = (node - first) * size + binned[:, f]
                g = np.bincount(cell, gradient, width * size).reshape(width, size).cumsum(axis=1)
                h = np.bincount(cell, weight, width * size).reshape(width, size).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
                gain = gain[:, :-1]
                if not gain.size:
                    continue
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                feature[first : first + width][better] = f
                cut[first : first + width][better] = c[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        at = node - inner
        value = -rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + l2)
        score += value[at]
        features.append(feature)
        edges.append(cut)
        leaves.append(value)
    return BoostedTrees(base, np.array(features), np.array(edges), np.array(leaves))


def threshold_for_precision(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """Lowest threshold at which the rows at or above it are right in at least ``precision`` of cases; 1.1 if none is."""
    order = np.argsort(-probability, kind="stable")
    p, right = probability[order], np.cumsum(np.asarray(y)[order])
    last_of_tie = np.append(p[1:] != p[:-1], True)
    good = last_of_tie & (right / np.arange(1, len(p) + 1) >= precision)
    return float(p[np.flatnonzero(good)[-1]]) if good.any() else 1.1
