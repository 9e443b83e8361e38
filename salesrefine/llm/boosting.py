"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. ``smoothing`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0
    min_leaf_rows: int = 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, with the children of node i at 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Traversal is vectorized over rows and trees, level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return up to ``bins - 1`` edges, padded with infinity: value midpoints at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), bins - bins // 4, endpoint=False)[1:],
    )
    edge_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: bins // 4]
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return np.pad(
        (distinct[edge_indices] + distinct[edge_indices + 1]) / 2,
        (0, bins - len(edge_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split (feature, last left bin) per node in a level; use the last bin if no gain is positive."""
    histogram_indices = binned + nodes * settings.bins
    histograms = np.array(
        [
            [
                np.bincount(indices, weights, width * settings.bins)
                for indices in histogram_indices
            ]
            for weights in (gradients, hessians, None)
        ]
    )
    left = (
        histograms.reshape(3, len(binned), width, settings.bins)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.smoothing)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(width, -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, settings.bins - 1)


def grow_forest(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit 0/1 labels using Newton steps on the logistic loss. With no training rows, every probability is 0.5."""
    edges = np.array([_compute_bin_edges(values, settings.bins) for values in rows.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_leaves = 2**settings.depth
    margins = np.full(len(rows), bias)
    split_shape = (settings.trees, n_leaves - 1)
    forest = Forest(
        bias,
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((settings.trees, n_leaves)),
    )
    for tree in range(settings.trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for width in (2**level for level in range(settings.depth)):
            features, bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, settings
            )
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[features, bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(rows))] > bins[nodes]
            )
        newton_steps = -np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + settings.smoothing
        )
        forest.leaves[tree] = settings.learning_rate * newton_steps
        margins += forest.leaves[tree, nodes]
    return forest
