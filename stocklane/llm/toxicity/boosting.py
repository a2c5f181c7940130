"""Gradient-boosted trees (Friedman, 2001) and isotonic calibration for a feature matrix of bounded size.

Training is deterministic: the same sample always produces the same model.
"""

from typing import NamedTuple

import numpy as np

_NUM_TREES = 60
_TREE_DEPTH = 3
_LEARNING_RATE = 0.2
_NUM_BINS = 32
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A full binary tree in heap order. A row goes to the right child if its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        rows = np.arange(len(matrix))
        node = np.zeros(len(matrix), int)
        for _ in range(_TREE_DEPTH):
            node = (
                2 * node
                + 1
                + (matrix[rows, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


class BoostedTrees:
    """Histogram-based gradient-boosted trees, each taking a Newton step on the logistic loss.

    Every feature is positive evidence for the label, so splits have an increasing monotonic constraint. This stops
    the model from learning spurious patterns in a small sample, such as few capital letters indicating abuse.
    """

    def __init__(self, matrix: np.ndarray, labels: np.ndarray):
        thresholds = np.array([_compute_bin_thresholds(column) for column in matrix.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, matrix.T)
            ]
        )
        self._prior = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        self._trees: list[Tree] = []
        margins = np.full(len(labels), self._prior)
        for _ in range(_NUM_TREES):
            probs = 1 / (1 + np.exp(-margins))
            self._trees.append(
                _grow_tree(bins, thresholds, labels - probs, probs * (1 - probs))
            )
            margins += self._trees[-1].predict(matrix)

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        return self._prior + sum(tree.predict(matrix) for tree in self._trees)


class IsotonicCalibrator:
    """Isotonic regression of labels on margins, fitted with the pool adjacent violators algorithm (PAVA).

    Interpolates linearly between pool centres to preserve the ordering of the margins between them.
    """

    def __init__(self, margins: np.ndarray, labels: np.ndarray):
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [counts, np.bincount(inverse, labels), values * counts]
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, positives, margin_sums = np.array(pools).T
        self._centres = margin_sums / counts
        self._shares = positives / counts

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self._centres, self._shares)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return bin edges sampled evenly from the midpoints of adjacent distinct values, padded with infinity."""
    values = np.unique(column)
    edges = (values[1:] + values[:-1]) / 2
    edges = edges[
        np.linspace(0, len(edges) - 1, min(len(edges), _NUM_BINS - 1))
        .round()
        .astype(int)
    ]
    return np.concatenate([edges, np.full(_NUM_BINS - len(edges), np.inf)])


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    n_rows, n_features = bins.shape
    node = np.zeros(n_rows, int)
    features = []
    split_bins = []
    for level in range(_TREE_DEPTH):
        shape = (2**level, n_features, _NUM_BINS)
        hist_idx = (
            (node[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(hist_idx, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        left_value = left_residual / (left_hessian + _L2_PENALTY)
        right_value = right_residual / (
            left_hessian[..., -1:] - left_hessian + _L2_PENALTY
        )
        # The last bin is exempt from the monotonic constraint because it leaves the node unsplit.
        gain = (left_residual * left_value + right_residual * right_value) * (
            (right_value > left_value) | (np.arange(_NUM_BINS) == _NUM_BINS - 1)
        )
        # Round the gains so that ties go to the earlier feature regardless of floating-point error.
        feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).round(9).argmax(axis=1), _NUM_BINS
        )
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split_bin[node])
        features += feature.tolist()
        split_bins += split_bin.tolist()
    leaf_values = np.bincount(node, residuals, 2**_TREE_DEPTH) / (
        np.bincount(node, hessians, 2**_TREE_DEPTH) + _L2_PENALTY
    )
    return Tree(
        np.array(features),
        thresholds[features, split_bins],
        _LEARNING_RATE * leaf_values,
    )
