"""Gradient-boosted decision trees for two classes, over binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth, each a pair of arrays: the split (feature, bin) of every inner node in
    level order, and the value of every leaf."""

    edges: list[np.ndarray]
    start: float
    depth: int
    splits: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.searchsorted(e, c, "left") for e, c in zip(self.edges, rows.T, strict=True)]
        ).astype(np.int64)

    def leaf(self, splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            feature, least = splits[node].T
            node = 2 * node + 1 + (bins[row, feature] > least)
        return node - (2**self.depth - 1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        odds = np.full(len(rows), self.start)
        for splits, leaves in zip(self.splits, self.leaves, strict=True):
            odds += leaves[self.leaf(splits, bins)]
        return 1 / (1 + np.exp(-odds))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4,
    rate: float = 0.25, smooth: float = 2.0, n_bins: int = 32,
) -> BoostedTrees:
    """Fit on the logistic loss; each leaf takes a Newton step, held back by `smooth`."""
    shares = np.linspace(0, 1, n_bins + 1)[1:-1]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(
        [np.unique(np.quantile(c, shares)) for c in rows.T], float(np.log(share / (1 - share))), depth
    )
    bins, width = model.bins(rows), rows.shape[1]
    odds = np.full(len(rows), model.start)
    columns = np.arange(width) * n_bins
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-odds))
        slope, curve = labels - guess, guess * (1 - guess)
        splits = np.zeros((2**depth - 1, 2), np.int64)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * n_bins + columns + bins).ravel()
            sums = [
                np.bincount(cell, np.repeat(w, width), count * width * n_bins).reshape(count, width, n_bins)
                for w in (slope, curve)
            ]
            left = [s.cumsum(axis=2) for s in sums]
            total = [s[:, :, -1:] for s in left]
            gain = sum(
                g**2 / (h + smooth) for g, h in (left, [t - x for t, x in zip(total, left, strict=True)])
            )
            best = gain.reshape(count, -1).argmax(axis=1)
            splits[first : first + count] = np.column_stack(np.divmod(best, n_bins))
            feature, least = splits[node].T
            node = 2 * node + 1 + (bins[np.arange(len(rows)), feature] > least)
        leaf = node - (2**depth - 1)
        steps = np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + smooth)
        model.splits.append(splits)
        model.leaves.append(rate * steps)
        odds += model.leaves[-1][leaf]
    return model
