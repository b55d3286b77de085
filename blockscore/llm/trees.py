"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints.

All trees are complete binary trees of one depth. A node's children stand at
``2 i + 1`` and ``2 i + 2``, so scoring is a few array lookups per level for all
rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
SMOOTH = 1.0


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` (tree, inner node), ``leaf`` (tree, leaf), ``start``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of ``x``; NaN counts as below every threshold."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while inner and at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return total


def _best_split(g: np.ndarray, h: np.ndarray, monotone: np.ndarray, low: float,
                high: float) -> tuple[int, int, float]:
    """Feature, last bin on the left and the middle of both sides' values, by gain;
    (-1, 0, 0) if no split helps. ``g``, ``h``: gradient sums by feature and bin."""
    gl, hl = g.cumsum(axis=1)[:, :-1], h.cumsum(axis=1)[:, :-1]
    gr, hr = g.sum(axis=1)[:, None] - gl, h.sum(axis=1)[:, None] - hl
    left = np.clip(-gl / (hl + SMOOTH), low, high)
    right = np.clip(-gr / (hr + SMOOTH), low, high)
    score = lambda s, t, w: -(s * w + 0.5 * (t + SMOOTH) * w * w)
    whole = np.clip(-(gl + gr) / (hl + hr + SMOOTH), low, high)
    gain = score(gl, hl, left) + score(gr, hr, right) - score(gl + gr, hl + hr, whole)
    gain[(hl < 1) | (hr < 1) | (monotone[:, None] * (right - left) < 0)] = 0
    f, b = np.unravel_index(gain.argmax(), gain.shape)
    return (int(f), int(b), (left[f, b] + right[f, b]) / 2) if gain[f, b] > 1e-6 else (-1, 0, 0.0)


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.2) -> Trees:
    """Fit log odds of ``y`` (0 or 1). ``monotone``: 1 or -1 for a feature that may only
    raise or lower the score, else 0. Without rows, or with one class, every row gets
    the smoothed base rate."""
    inner, signs = 2 ** depth - 1, np.array(monotone)
    base = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(base / (1 - base)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(feature[:0], threshold[:0], leaf[:0], start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    cells = bins + BINS * np.arange(x.shape[1])
    score = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        bounds = {0: (-4.0, 4.0)}
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            sums = [np.bincount(cells[rows].ravel(), np.repeat(w[rows], x.shape[1]),
                                BINS * x.shape[1]).reshape(-1, BINS) for w in (g, h)]
            low, high = bounds[node]
            f, b, middle = _best_split(*sums, signs, low, high)
            right = np.zeros(len(rows), bool)
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if f >= 0 and b < len(edges[f]):
                feature[t, node], threshold[t, node] = f, edges[f][b]
                right = bins[rows, f] > b
                if signs[f]:
                    sides = [(low, middle), (middle, high)]
                    bounds[2 * node + 1], bounds[2 * node + 2] = sides[::signs[f]]
            at[rows] = 2 * node + 1 + right
        for k in range(inner + 1):
            rows = at == inner + k
            value = -g[rows].sum() / (h[rows].sum() + SMOOTH)
            leaf[t, k] = rate * np.clip(value, *bounds[inner + k])
        score += leaf[t, at - inner]
    return Trees(feature, threshold, leaf, start)
