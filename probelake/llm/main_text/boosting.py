"""Histogram-based gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Evaluating a tree takes a few
vectorized comparisons and one lookup, which is fast enough to run inside the scan alongside the
parser. An MLlib model would need one row per DOM node and a shuffle to regroup them.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 4000
_LEARNING_RATE = 0.3
_L2 = 1.0


class _Tree(NamedTuple):
    features: tuple[int, ...]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids += leaf_ids
            leaf_ids += feature_matrix[feature] > threshold
        return leaf_ids


class BoostedTrees(NamedTuple):
    """Gradient-boosted binary classifier. Inputs have shape ``(num_features, num_examples)``."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        rounds: int = 120,
        depth: int = 6,
    ) -> "BoostedTrees":
        """Fit the model with Newton steps on the logistic loss. With no examples, it always predicts log-odds of 0.

        Each tree's splits are chosen on examples sampled in proportion to their gradient magnitude,
        so the many easy examples cost little. Leaf values are then computed from all examples.
        """
        model, rng = cls([]), np.random.default_rng(0)
        if not len(labels):
            return model
        bin_edges = [_compute_bin_edges(values) for values in feature_matrix]
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, feature_matrix)
            ],
            np.uint8,
        )
        log_odds = np.zeros(len(labels))
        for _ in range(rounds):
            probabilities = 0.5 + 0.5 * np.tanh(log_odds / 2)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            sample_probs = np.clip(
                np.abs(gradients) * _ROWS_PER_TREE / (np.abs(gradients).sum() + 1e-9),
                0.01,
                1,
            )
            sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted_stats = (
                values[sample_indices] / sample_probs[sample_indices]
                for values in (gradients, hessians)
            )
            features, split_bins = zip(
                *_find_best_splits(bins[:, sample_indices], *weighted_stats, depth)
            )
            tree = _Tree(
                features,
                [
                    bin_edges[feature][split_bin]
                    for feature, split_bin in zip(features, split_bins)
                ],
                np.zeros(2**depth),
            )
            leaf_ids = tree.leaves(feature_matrix)
            gradient_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (gradients, hessians)
            )
            tree.values[:] = _LEARNING_RATE * gradient_sums / (hessian_sums + _L2)
            log_odds += tree.values[leaf_ids]
            model.trees.append(tree)
        return model

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each example."""
        return sum(
            (tree.values.take(tree.leaves(feature_matrix)) for tree in self.trees),
            np.zeros(feature_matrix.shape[1]),
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `_BINS` upper bin edges in ascending order. Low-cardinality features get one bin per distinct value."""
    edges = np.unique(values)
    if len(edges) > _BINS:
        edges = np.unique(np.quantile(values, np.linspace(0, 1, _BINS), method="lower"))
    return np.pad(edges, (0, _BINS - len(edges)), "edge")


def _find_best_splits(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple]:
    """Return the split with the highest total gain across each level's nodes, as a feature and the bin to split after."""
    splits = []
    node_ids = np.zeros(bins.shape[1], np.int64)
    feature_bin_ids = bins + _BINS * np.arange(len(bins))[:, None]
    weights = [np.tile(values, len(bins)) for values in (gradients, hessians)]
    for level in range(depth):
        shape = (2**level, len(bins), _BINS)
        flat_indices = (feature_bin_ids + node_ids * len(bins) * _BINS).ravel()
        histograms = (
            np.bincount(flat_indices, values, np.prod(shape)) for values in weights
        )
        cum_gradient, cum_hessian = (
            histogram.reshape(shape).cumsum(axis=2) for histogram in histograms
        )
        left_gain = cum_gradient**2 / (cum_hessian + _L2)
        right_gain = (cum_gradient[..., -1:] - cum_gradient) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _L2
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), _BINS
        )
        splits.append((feature, split_bin))
        node_ids = 2 * node_ids + (bins[feature] > split_bin)
    return splits
