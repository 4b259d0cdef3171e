"""Gradient-boosted trees with monotonic constraints, scored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth; the children of node i are nodes 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` hold (tree, inner node), ``value`` (tree, leaf).
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class per row of ``x``."""
        total, each = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Forest:
    """Fit a forest to 0/1 targets ``y`` by second-order boosting on histograms.

    ``monotone`` has 1, -1 or 0 per feature: the score may only rise, only
    fall, or do either as the feature rises.  Without rows, or with one class
    only, the forest has no trees and scores the class share.
    """
    share = (y.sum() + 1) / (len(y) + 1) if len(y) else 1.0
    base = float(np.log(share / max(1 - share, 1e-6)))
    inner = 2 ** depth - 1
    features, thresholds, values = [], [], []
    if 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        margin = np.full(len(y), base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            tree = _grow(binned, cuts, y - chance, chance * (1 - chance) + 1e-9, monotone, depth,
                         bins, ridge)
            features.append(tree[0])
            thresholds.append(tree[1])
            values.append(rate * tree[2])
            margin += rate * tree[2][tree[3] - inner]
    return Forest(base, np.array(features, np.int64).reshape(-1, inner),
                  np.array(thresholds, float).reshape(-1, inner),
                  np.array(values, float).reshape(-1, inner + 1))


def _grow(binned, cuts, gradient, weight, monotone, depth, bins, ridge):
    """One tree: split features, thresholds, leaf values and each row's leaf.

    A split on a constrained feature must order its two sides, and the middle
    between them bounds everything grown below, so that later splits can't
    undo the order.
    """
    inner = 2 ** depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(binned.shape[1], np.int64)
    for i in range(inner):
        rows = np.flatnonzero(node == i)
        best = (1e-6, None)
        for f, cut in enumerate(cuts if len(rows) else ()):
            g = np.bincount(binned[f, rows], gradient[rows], bins).cumsum()
            h = np.bincount(binned[f, rows], weight[rows], bins).cumsum()
            left = np.clip(g[:-1] / (h[:-1] + ridge), low[i], high[i])
            right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge), low[i], high[i])
            whole = np.clip(g[-1] / (h[-1] + ridge), low[i], high[i])
            gain = (_gain(left, g[:-1], h[:-1] + ridge)
                    + _gain(right, g[-1] - g[:-1], h[-1] - h[:-1] + ridge)
                    - _gain(whole, g[-1], h[-1] + ridge))
            gain[monotone[f] * (right - left) < 0] = 0
            gain[len(cut):] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], f, at, (left[at] + right[at]) / 2)
        a, b = 2 * i + 1, 2 * i + 2
        low[[a, b]], high[[a, b]] = low[i], high[i]
        right_side = np.zeros(len(rows), bool)
        if best[1] is not None:
            _, feature[i], at, middle = best
            threshold[i] = cuts[feature[i]][at]
            right_side = binned[feature[i], rows] > at
            if monotone[feature[i]] > 0:
                high[a] = low[b] = middle
            elif monotone[feature[i]] < 0:
                low[a] = high[b] = middle
        node[rows] = np.where(right_side, b, a)
    leaf = node - inner
    value = (np.bincount(leaf, gradient, inner + 1)
             / (np.bincount(leaf, weight, inner + 1) + ridge))
    return feature, threshold, np.clip(value, low[inner:], high[inner:]), node


def _gain(value, g, h):
    """Loss saved by giving rows with gradient sum g and weight h this value."""
    return 2 * value * g - value * value * h
