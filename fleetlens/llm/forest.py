"""A small random forest for two classes, fitted on a bounded labelled sample and applied to whole Arrow batches."""

from __future__ import annotations

import numpy as np


class RandomForest:
    """Trees on bootstrap samples that choose each split among a few random features and thresholds by Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 9, seed: int = 11):
        self._random = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            drawn = self._random.integers(0, len(rows), len(rows))
            nodes: list[list[float]] = []
            self._grow(rows[drawn], labels[drawn].astype(float), depth, nodes)
            self.trees.append(np.array(nodes))

    def _grow(self, rows: np.ndarray, labels: np.ndarray, depth: int, nodes: list[list[float]]) -> int:
        """Append the subtree for these rows; a node is (feature or -1, threshold, left, right, share of ones)."""
        at, share = len(nodes), labels.mean()
        nodes.append([-1, 0, at, at, share])
        if depth == 0 or len(rows) < 6 or share in (0, 1):
            return at
        best = (share * (1 - share) * len(rows) - 1e-9, 0, 0.0)
        for feature in self._random.permutation(rows.shape[1])[: max(2, int(rows.shape[1] ** 0.5))]:
            values = rows[:, feature]
            for threshold in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 12))):
                right = values > threshold
                ones, n = labels[right].sum(), right.sum()
                if 0 < n < len(rows):
                    rest = labels.sum() - ones
                    impurity = ones * (1 - ones / n) + rest * (1 - rest / (len(rows) - n))
                    best = min(best, (impurity, feature, threshold))
        impurity, feature, threshold = best
        right = rows[:, feature] > threshold
        if right.all() or not right.any():
            return at
        left_at = self._grow(rows[~right], labels[~right], depth - 1, nodes)
        right_at = self._grow(rows[right], labels[right], depth - 1, nodes)
        nodes[at] = [feature, threshold, left_at, right_at, share]
        return at

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := tree[at, 0] >= 0).any():
                node = tree[at[inner]]
                goes_right = rows[inner, node[:, 0].astype(int)] > node[:, 1]
                at[inner] = np.where(goes_right, node[:, 3], node[:, 2])
            total += tree[at, 4]
        return total / len(self.trees)
