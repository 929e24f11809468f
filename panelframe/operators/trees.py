"""Regression trees for forests that Spark grows in parallel.

Each task holds a random block of the rows as a matrix and grows trees on bootstrap
samples of it, so a forest learns from all rows while no task needs them all (small
votes, Breiman 1999).  Missing values (NaN) are greater than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Quantiles at which a column may be cut, and the bins they make: one for missing values, two at the ends.
CUTS = 31
WIDTH = CUTS + 3

#: Per node in heap order: the feature (-1 in a leaf), the greatest value that goes left, and the mean.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def matrix(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> np.ndarray:
    """The columns of a whole partition with NaN for missing values."""
    parts = [np.stack([b[c].to_numpy(zero_copy_only=False).astype(np.float64) for c in columns], axis=1) for b in batches]
    return np.concatenate([np.empty((0, len(columns))), *parts])


def binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each value, and for each column the greatest value of its bins."""
    bins, limits = np.empty(x.shape, dtype=np.uint8), np.full((x.shape[1], WIDTH), np.inf)
    for i, column in enumerate(x.T):
        known = np.sort(column[~np.isnan(column)])
        edges = np.unique(known[[0, *np.arange(1, CUTS + 1) * len(known) // (CUTS + 1)]]) if len(known) else known
        limits[i, : len(edges)] = edges
        bins[:, i] = np.where(np.isnan(column), WIDTH - 1, np.searchsorted(edges, column))
    return bins, limits


def grow_tree(bins: np.ndarray, limits: np.ndarray, y: np.ndarray, depth: int, dice: np.random.Generator) -> tuple[Tree, np.ndarray]:
    """A tree on a bootstrap sample, and how much each feature reduced the squared error.  Every node tries a third of the features."""
    size, tried = 2 ** (depth + 1) - 1, -(-bins.shape[1] // 3)
    feature, cut, value, gains = np.full(size, -1), np.full(size, np.inf), np.zeros(size), np.zeros(bins.shape[1])
    nodes = [(0, dice.integers(len(y), size=len(y)))]
    for node, rows in nodes:
        value[node] = y[rows].mean()
        rest = y[rows] - value[node]
        if 2 * node + 2 >= size or not rest.any():
            continue
        some = dice.choice(bins.shape[1], tried, replace=False)
        at = (bins[rows[:, None], some] + np.arange(tried) * WIDTH).ravel()
        left = np.bincount(at, minlength=tried * WIDTH).reshape(tried, WIDTH).cumsum(axis=1)[:, :-1]
        total = np.bincount(at, np.repeat(rest, tried), tried * WIDTH).reshape(tried, WIDTH).cumsum(axis=1)[:, :-1]
        right = len(rows) - left
        # The deviations add up to zero, so both sides have the same sum but for its sign.
        gain = np.where((left > 0) & (right > 0), total**2 * (1 / left.clip(1) + 1 / right.clip(1)), 0)
        best, last = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best, last] <= 1e-12 * (rest @ rest):
            continue
        chosen = some[best]
        feature[node], cut[node] = chosen, limits[chosen, last]
        gains[chosen] += gain[best, last]
        goes_left = bins[rows, chosen] <= last
        nodes += [(2 * node + 1, rows[goes_left]), (2 * node + 2, rows[~goes_left])]
    return (feature, cut, value), gains


def predict(forest: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Mean prediction of the trees for each row."""
    total, every = np.zeros(len(x)), np.arange(len(x))
    for feature, cut, value in forest:
        node = np.zeros(len(x), dtype=np.int64)
        while (inner := feature[node] >= 0).any():
            node = np.where(inner, 2 * node + 2 - (x[every, feature[node]] <= cut[node]), node)
        total += value[node]
    return total / max(len(forest), 1)
