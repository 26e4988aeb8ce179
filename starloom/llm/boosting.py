"""Gradient-boosted trees over dense features, and isotonic calibration, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth.  A row goes right at a node if its feature exceeds the limit."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - len(features)]
        return total


def _best_splits(binned: np.ndarray, place: np.ndarray, nodes: int, gradient: np.ndarray, weight: np.ndarray):
    """The feature and bin that lower the loss most, for every node of a level."""
    best = np.full(nodes, 1e-6)
    feature, cut = np.zeros(nodes, dtype=np.int64), np.full(nodes, _BINS)
    for k in range(binned.shape[1]):
        at = place * _BINS + binned[:, k]
        g = np.bincount(at, gradient, nodes * _BINS).reshape(nodes, _BINS).cumsum(axis=1)
        h = np.bincount(at, weight, nodes * _BINS).reshape(nodes, _BINS).cumsum(axis=1)
        rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
        gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
        gain[(h < 0.5) | (rest_h < 0.5)] = 0
        top = gain.argmax(axis=1)
        better = gain[np.arange(nodes), top] > best
        best[better] = gain[np.arange(nodes), top][better]
        feature[better], cut[better] = k, top[better]
    return feature, cut


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2) -> BoostedTrees:
    """Fit to labels 0 and 1 by Newton steps on the logistic loss."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    features = np.zeros((trees, inner), dtype=np.int64)
    limits, values = np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS)[1:-1])) for column in rows.T] if len(rows) else []
    edges = [np.append(e, np.full(_BINS - len(e) + 1, np.inf)) for e in edges]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1) if len(rows) else rows
    margin = np.full(len(rows), start)
    for t in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        place = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            feature, cut = _best_splits(binned, place, 2**level, gradient, weight)
            first = 2**level - 1
            features[t, first : first + 2**level] = feature
            limits[t, first : first + 2**level] = [edges[f][c] for f, c in zip(feature, cut)]
            place = 2 * place + (binned[np.arange(len(rows)), feature[place]] > cut[place])
        values[t] = rate * np.bincount(place, gradient, leaves) / (np.bincount(place, weight, leaves) + 1)
        margin += values[t][place]
    return BoostedTrees(start, features, limits, values)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points ``(margin, share of label 1)`` of the best rising step function, for ``np.interp``."""
    places, at = np.unique(margins, return_inverse=True)
    blocks: list[list[float]] = []
    for place, hits, count in zip(places, np.bincount(at, labels), np.bincount(at)):
        blocks.append([place, place, hits, count])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, hits, count = blocks.pop()
            blocks[-1][1] = last
            blocks[-1][2] += hits
            blocks[-1][3] += count
    return np.array([x for b in blocks for x in b[:2]]), np.array([b[2] / b[3] for b in blocks for _ in range(2)])
