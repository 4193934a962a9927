"""Histogram gradient-boosted trees for two classes, in numpy.

Values are put into at most ``BINS`` bins per column, and every level of a tree
comes from histograms of gradients over those bins. A fitted model is three flat
arrays, one entry per node of complete trees: the column and the threshold of
each inner node and the value of each leaf. All rows walk all trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """``columns`` and ``limits`` are trees x inner nodes, ``leaves`` trees x leaves."""

    base: float
    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of ``x``."""
        trees, inner = self.columns.shape
        first = np.arange(trees) * inner
        columns, limits = self.columns.ravel(), self.limits.ravel()
        node = np.zeros((len(x), trees), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            at = first + node
            node = 2 * node + 1 + (x[rows, columns[at]] > limits[at])
        leaf = self.leaves.ravel()[np.arange(trees) * (inner + 1) + node - inner]
        return 1 / (1 + np.exp(-(self.base + leaf.sum(axis=1))))


def _cuts(x: np.ndarray) -> list[np.ndarray]:
    """Bin borders of every column: middles between quantiles that differ."""
    borders = []
    for column in x.T:
        seen = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        borders.append((seen[1:] + seen[:-1]) / 2)
    return borders


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    rate: float = 0.1,
    least_weight: float = 1.0,
    damping: float = 1.0,
) -> Trees:
    """Fit trees to rows ``x`` and classes ``y`` (0 or 1) by their log loss.

    ``least_weight`` is the least sum of second derivatives on either side of a
    split, ``damping`` shrinks leaves with few rows. Without rows of both
    classes, every score is the smoothed share of class 1.
    """
    rows, wide = x.shape if len(x) else (0, max(1, x.shape[1]))
    share = (float(y.sum()) + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    columns = np.zeros((trees, inner), dtype=np.int64)
    limits = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if rows == 0 or y.min() == y.max():
        return Trees(base, columns[:1], limits[:1], leaves[:1])

    borders = _cuts(x)
    binned = np.stack([np.searchsorted(b, c, side="left") for b, c in zip(borders, x.T, strict=True)], axis=1)
    cell = binned + np.arange(wide) * BINS
    raw = np.full(rows, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, bend = chance - y, chance * (1 - chance)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            flat = ((node - first)[:, None] * (wide * BINS) + cell).ravel()
            shape = (many, wide, BINS)
            g = np.bincount(flat, np.repeat(slope, wide), many * wide * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(flat, np.repeat(bend, wide), many * wide * BINS).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + damping) + (all_g - g) ** 2 / (all_h - h + damping) - all_g**2 / (all_h + damping)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(many, -1).argmax(axis=1)
            column, cut = np.divmod(best, BINS)
            useful = gain.reshape(many, -1)[np.arange(many), best] > 1e-9
            for k in np.flatnonzero(useful):
                columns[tree, first + k] = column[k]
                limits[tree, first + k] = borders[column[k]][cut[k]]
            mine = node - first
            node = 2 * node + 1 + (useful[mine] & (binned[np.arange(rows), column[mine]] > cut[mine]))
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        leaves[tree] = -rate * g / (h + damping)
        raw += leaves[tree][leaf]
    return Trees(base, columns, limits, leaves)
