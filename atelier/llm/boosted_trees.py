"""Gradient-boosted trees with monotonic constraints, held as flat numpy arrays.

Trees are complete and of one depth: node ``i`` has children ``2i + 1`` (value up
to the threshold) and ``2i + 2``. A batch is scored one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf, ``base`` log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        at_row = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _split(gradient, hessian, low, high, constraints, penalty):
    """Best feature, bin and leaf values from histograms (feature, bin) of one node; None if no split gains."""
    left_g, left_h = np.cumsum(gradient, axis=1)[:, :-1], np.cumsum(hessian, axis=1)[:, :-1]
    all_g, all_h = gradient.sum(axis=1, keepdims=True), hessian.sum(axis=1, keepdims=True)
    right_g, right_h = all_g - left_g, all_h - left_h
    left = np.clip(-left_g / (left_h + penalty), low, high)
    right = np.clip(-right_g / (right_h + penalty), low, high)

    def gain(g, h, v):
        return -(g * v + 0.5 * (h + penalty) * v * v)

    whole = np.clip(-all_g / (all_h + penalty), low, high)
    won = gain(left_g, left_h, left) + gain(right_g, right_h, right) - gain(all_g, all_h, whole)
    allowed = (np.minimum(left_h, right_h) >= 1) & (constraints[:, None] * (right - left) >= 0)
    won = np.where(allowed, won, -np.inf)
    f, b = np.unravel_index(np.argmax(won), won.shape)
    return (f, b, left[f, b], right[f, b]) if won[f, b] > 1e-6 else None


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting over quantile bins.

    ``constraints`` has 1 for a feature with which the probability may only
    rise, -1 for one with which it may only fall, and 0 for a free one.
    """
    n, features = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(features)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = p - labels, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        start = -gradient.sum() / (hessian.sum() + penalty)
        bounds, values = {0: (-np.inf, np.inf)}, {0: start}
        for i in range(inner):
            low, high = bounds[i]
            here = np.flatnonzero(node == i)
            best = None
            if len(here) > 1:
                cells = binned[here] + np.arange(features) * bins
                sums = [
                    np.bincount(cells.ravel(), np.repeat(x[here], features), features * bins).reshape(features, bins)
                    for x in (gradient, hessian)
                ]
                best = _split(*sums, low, high, constraints, penalty)
            if best is None:
                node[here] = 2 * i + 1
                for child in (2 * i + 1, 2 * i + 2):
                    bounds[child], values[child] = (low, high), values[i]
                continue
            f, b, left, right = best
            out.feature[t, i], out.threshold[t, i] = f, edges[f][b] if b < len(edges[f]) else np.inf
            node[here] = 2 * i + 1 + (binned[here, f] > b)
            middle = (left + right) / 2
            rising = constraints[f]
            bounds[2 * i + 1] = (middle, high) if rising < 0 else (low, middle) if rising > 0 else (low, high)
            bounds[2 * i + 2] = (low, middle) if rising < 0 else (middle, high) if rising > 0 else (low, high)
            values[2 * i + 1], values[2 * i + 2] = left, right
        out.value[t] = [rate * values[i] for i in range(inner, 2 * inner + 1)]
        total += out.value[t][node - inner]
    return out
