"""Generalised additive models with pairwise interactions, as lookup tables.

Shallow trees are boosted on one feature at a time, in cycles, and summed into
one table per feature; then the same on the pairs of features that explain
most of what is left. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

PAIR_BINS = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> int | None:
    """Place that splits a row of gradient sums with the greatest gain."""
    if len(g) < 2:
        return None
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g ** 2 / (left_h + ridge) + right_g ** 2 / (right_h + ridge)
    best = int(np.argmax(gain))
    return best + 1 if gain[best] > g.sum() ** 2 / (h.sum() + ridge) + 1e-12 else None


def _tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin after up to ``depth`` levels of cuts."""
    cut = _best_cut(g, h, ridge) if depth else None
    if cut is None:
        return np.full(len(g), g.sum() / (h.sum() + ridge))
    return np.concatenate([_tree(g[:cut], h[:cut], ridge, depth - 1),
                           _tree(g[cut:], h[cut:], ridge, depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """One cut across rows, then one across the columns of each half."""
    cut = _best_cut(g.sum(1), h.sum(1), ridge) or len(g)
    out = np.empty_like(g)
    for part in (slice(0, cut), slice(cut, len(g))):
        out[part] = _tree(g[part].sum(0), h[part].sum(0), ridge, 1)
    return out


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    @staticmethod
    def _bins(edges: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for table, bins in zip(self.tables, self._bins(self.edges, x)):
            total += table[bins]
        coarse = self._bins(self.pair_edges, x)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[a], coarse[b]]
        return sigmoid(total)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 150,
            pairs: int = 10, rate: float = 0.1, ridge: float = 5.0) -> AdditiveModel:
        """Fit to features ``x`` and labels ``y`` of 0 and 1. Without rows, or
        with one label only, the model gives (nearly) the same score to all."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        cuts = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
                          if len(y) else np.array([]) for column in x.T]
        model = cls(float(np.log(share / (1 - share))), cuts(bins), [], [], cuts(PAIR_BINS), [])
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        if len(np.unique(y)) < 2:
            return model
        fine, coarse = cls._bins(model.edges, x), cls._bins(model.pair_edges, x)
        total = np.full(len(y), model.base)

        def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = sigmoid(total)
            return (np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size))

        for _ in range(cycles):
            for table, index in zip(model.tables, fine):
                step = rate * _tree(*sums(index, len(table)), ridge)
                table += step
                total += step[index]

        shape = lambda a, b: (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        joint = lambda a, b: coarse[a] * shape(a, b)[1] + coarse[b]
        gains = {}
        for a, b in combinations(range(x.shape[1]), 2):
            g, h = sums(joint(a, b), int(np.prod(shape(a, b))))
            gains[a, b] = float((g ** 2 / (h + ridge)).sum())
        model.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
        model.pair_tables = [np.zeros(shape(a, b)) for a, b in model.pairs]
        for _ in range(cycles // 2):
            for table, (a, b) in zip(model.pair_tables, model.pairs):
                index = joint(a, b)
                g, h = (s.reshape(table.shape) for s in sums(index, table.size))
                step = rate * _pair_tree(g, h, ridge)
                table += step
                total += step.ravel()[index]
        return model
