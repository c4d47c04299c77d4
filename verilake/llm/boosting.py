"""Gradient-boosted trees for two classes, small enough to train on the driver."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes by number: the feature and threshold of a split, its left child (the right one follows), or a leaf's value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), dtype=np.int64)
        while True:
            inner = np.flatnonzero(self.left[at] > 0)
            if not len(inner):
                return self.value[at]
            node = at[inner]
            at[inner] = self.left[node] + (rows[inner, self.feature[node]] > self.threshold[node])


def _grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray], depth: int) -> Tree:
    """One tree that follows the loss's first and second derivatives."""
    nodes, todo = [[0, 0.0, 0, 0.0]], [(0, np.arange(len(rows)), depth)]
    gain_of = lambda g, h: g * g / (h + 1)
    while todo:
        node, at, levels = todo.pop()
        g, h = slope[at].sum(), bend[at].sum()
        nodes[node][3] = g / (h + 1)
        best = (1e-6, None)
        for feature, cut in enumerate(cuts if levels else []):
            group = np.searchsorted(cut, rows[at, feature])
            left_g = np.cumsum(np.bincount(group, slope[at], len(cut) + 1))[:-1]
            left_h = np.cumsum(np.bincount(group, bend[at], len(cut) + 1))[:-1]
            gain = np.where((left_h > 1) & (h - left_h > 1), gain_of(left_g, left_h) + gain_of(g - left_g, h - left_h) - gain_of(g, h), 0)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (feature, cut[gain.argmax()]))
        if best[1]:
            feature, threshold = best[1]
            above = rows[at, feature] > threshold
            nodes[node][:3] = [feature, threshold, len(nodes)]
            todo += [(len(nodes), at[~above], levels - 1), (len(nodes) + 1, at[above], levels - 1)]
            nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
    feature, threshold, left, value = zip(*nodes)
    return Tree(np.array(feature), np.array(threshold), np.array(left), np.array(value))


class Boosted(NamedTuple):
    trees: list[Tree]
    rate: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum((self.rate * tree.scores(rows) for tree in self.trees), np.zeros(len(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 3, rate: float = 0.3) -> Boosted:
    """Trees that raise the likelihood of ``labels`` (0 or 1), each one on what the earlier ones leave."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)))[:-1] if len(column) else column for column in rows.T]
    score, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        trees.append(_grow(rows, labels - chance, chance * (1 - chance), cuts, depth))
        score += rate * trees[-1].scores(rows)
    return Boosted(trees, rate)
