"""Histogram-based gradient-boosted decision trees, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, with one array row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes right if its feature value is
    at least the threshold. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over samples and trees at each level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values >= self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for Newton boosting with logistic loss."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    features_per_tree: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to binary labels.

        With no samples it predicts 0.5. With a single class, predictions are close to that class.
        """
        n_splits = 2**self.depth - 1
        n_features = samples.shape[1]
        positives = labels.sum()
        forest = Forest(
            base=float(np.log((positives + 0.5) / (len(labels) - positives + 0.5))),
            features=np.zeros((self.trees, n_splits), np.int64),
            thresholds=np.full((self.trees, n_splits), np.inf),
            leaves=np.zeros((self.trees, n_splits + 1)),
        )
        if not len(samples):
            return forest

        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [np.searchsorted(*pair, side="right") for pair in zip(edges, samples.T)]
        )
        margins = np.full(len(samples), forest.base)
        rng = np.random.default_rng(0)
        n_sampled = math.ceil(n_features * self.features_per_tree)
        for tree in range(self.trees):
            sampled_features = rng.permutation(n_features)[:n_sampled]
            predicted = sigmoid(margins)
            derivatives = predicted - labels, predicted * (1 - predicted)
            features, split_bins, leaf_ids = self._grow(
                binned[sampled_features], *derivatives
            )
            gradient, hessian = (
                np.bincount(leaf_ids, deriv, n_splits + 1) for deriv in derivatives
            )
            forest.features[tree] = sampled_features[features]
            forest.thresholds[tree] = edges[sampled_features[features], split_bins]
            forest.leaves[tree] = -self.learning_rate * gradient / (hessian + self.l2)
            margins += forest.leaves[tree, leaf_ids]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges: midpoints of adjacent values at quantiles and the widest gaps."""
        distinct, counts = np.unique(values, return_counts=True)
        midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
        gaps = np.argsort(-np.diff(distinct), kind="stable")[: self.bins // 8]
        ranks = np.linspace(0, len(values), self.bins - len(gaps))
        return np.sort(
            midpoints[np.append(gaps, np.searchsorted(np.cumsum(counts), ranks))]
        )

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[list[int], list[int], np.ndarray]:
        """Grow one tree level by level.

        Return each node's split feature and split bin (the last bin to go left), and each sample's
        leaf index.
        """
        features, split_bins = [], []
        nodes = np.zeros(len(gradients), np.int64)
        for n_nodes in (2**level for level in range(self.depth)):
            hist_indices = binned + nodes * self.bins
            gradient, hessian = (
                np.array(
                    [
                        np.bincount(column, deriv, n_nodes * self.bins)
                        for column in hist_indices
                    ]
                )
                .reshape(len(binned), n_nodes, self.bins)
                .cumsum(axis=2)
                for deriv in (gradients, hessians)
            )
            right = (gradient[..., -1:] - gradient) ** 2 / (
                hessian[..., -1:] - hessian + self.l2
            )
            split_scores = gradient**2 / (hessian + self.l2) + right
            best_splits = (
                split_scores.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1)
            )
            feature, split_bin = np.divmod(best_splits, self.bins)
            features.extend(feature)
            split_bins.extend(split_bin)
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        return features, split_bins, nodes
