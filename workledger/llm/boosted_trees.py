"""Gradient-boosted trees on numpy arrays, with monotonic constraints.

Trees are complete binary trees of a fixed depth.  All trees of a model lie
in three flat arrays (feature, threshold, value), so scoring moves all rows
down one level of a tree with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """A logistic model: ``probability`` is that of label 1."""

    base: float
    depth: int
    feature: np.ndarray  # (trees, inner nodes), nodes numbered level by level from the root
    threshold: np.ndarray  # (trees, inner nodes); a row goes left when its value is at most this
    value: np.ndarray  # (trees, leaves)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to 0/1 labels.

    ``monotone`` has +1 for a feature whose growth may only raise the
    probability, -1 for one that may only lower it and 0 for a free one.
    A split that breaks the order is not taken, and the mean of the two sides
    bounds everything below them, so the constraint holds over whole trees.
    ``least`` is the least second-derivative weight of a side.  Without rows,
    or with labels of one kind, the model is a constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, depth, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    signs = np.asarray(monotone)
    features, thresholds, values = [], [], []
    total = np.full(len(rows), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = _best_splits(binned, node - first, count, slope, weight, signs, low[first : first + count], high[first : first + count], bins, least, ridge)
            split = np.full(inner, bins)
            for k, (gain, f, cut, left, right) in enumerate(best):
                at = first + k
                low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
                if gain > 1e-9:
                    feature[at], threshold[at], split[at] = f, cuts[f][cut], cut
                    if signs[f]:
                        upper, lower = (2 * at + 2, 2 * at + 1) if signs[f] > 0 else (2 * at + 1, 2 * at + 2)
                        low[upper] = high[lower] = (left + right) / 2
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[node]] > split[node])
        leaf = node - inner
        value = np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        value = rate * np.clip(value, low[inner:], high[inner:])
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(base, depth, np.stack(features), np.stack(thresholds), np.stack(values))


def _best_splits(binned, node, nodes, slope, weight, signs, low, high, bins, least, ridge):
    """For each node: gain, feature, bin and the values of both sides of its best allowed split."""
    best = [(0.0, 0, 0, 0.0, 0.0)] * nodes
    for f in range(binned.shape[1]):
        cell = node * bins + binned[:, f]
        g = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
        h = np.bincount(cell, weight, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        left = np.clip(g / (h + ridge), low[:, None], high[:, None])
        right = np.clip((g_all - g) / (h_all - h + ridge), low[:, None], high[:, None])
        # The drop in loss when a side with sums g and h takes the value v is g*v - (h + ridge)*v*v/2.
        drop = lambda v, g, h: g * v - (h + ridge) * v * v / 2
        whole = np.clip(g_all / (h_all + ridge), low[:, None], high[:, None])
        gain = drop(left, g, h) + drop(right, g_all - g, h_all - h) - drop(whole, g_all, h_all)
        gain[(h < least) | (h_all - h < least) | (signs[f] * (right - left) < 0)] = 0
        cut = gain.argmax(axis=1)
        for k in range(nodes):
            if gain[k, cut[k]] > best[k][0]:
                best[k] = (gain[k, cut[k]], f, int(cut[k]), left[k, cut[k]], right[k, cut[k]])
    return best
