"""Histogram-based gradient-boosted trees for binary classification, with isotonic calibration.

Both are fitted on a bounded sample. The fitted models are stored as a few flat arrays, which tasks
use for vectorized batch scoring.
"""

from typing import NamedTuple

import numpy as np

# Keeps the log odds finite when all labels are the same.
MIN_RATE = 1e-6


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_leaf_weight: float = 0.5
    min_gain: float = 0.5
    feature_share: float = 0.4
    seed: int = 0


class Forest(NamedTuple):
    """Ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        num_trees, num_internal = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.base + self.leaf_value[tree, node - num_internal].sum(axis=1)
        )


def constant_forest(probability: float) -> Forest:
    """Return a forest with no trees that predicts the same probability for every row."""
    return Forest(
        _log_odds(probability),
        np.zeros((0, 0), np.intp),
        np.zeros((0, 0)),
        np.zeros((0, 1)),
    )


def fit_forest(
    features: np.ndarray, targets: np.ndarray, settings: BoostingSettings
) -> Forest:
    """Fit boosted trees by minimising logistic loss with Newton steps. Targets are in [0, 1]."""
    bin_edges = np.stack([_compute_bin_edges(col, settings.bins) for col in features.T])
    binned = np.stack(
        [np.searchsorted(edges, col) for edges, col in zip(bin_edges, features.T)]
    )
    num_internal = 2**settings.depth - 1
    forest = Forest(
        _log_odds(targets.mean()),
        np.zeros((settings.trees, num_internal), np.intp),
        np.zeros((settings.trees, num_internal)),
        np.zeros((settings.trees, num_internal + 1)),
    )
    rng = np.random.default_rng(settings.seed)
    row_indices = np.arange(len(targets))
    margin = np.full(len(targets), forest.base)
    for tree in range(settings.trees):
        sampled_features = rng.permutation(len(bin_edges))[
            : max(1, round(settings.feature_share * len(bin_edges)))
        ]
        sampled_bins = binned[sampled_features]
        predicted = _sigmoid(margin)
        residual, hessian = targets - predicted, predicted * (1 - predicted)
        node = np.zeros(len(targets), np.intp)
        for num_nodes in 2 ** np.arange(settings.depth):
            best, split_bin = _find_best_splits(
                sampled_bins, node, num_nodes, residual, hessian, settings
            )
            feature = sampled_features[best]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.feature[tree, level] = feature
            forest.threshold[tree, level] = bin_edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, values, num_internal + 1)
            for values in (residual, hessian)
        )
        forest.leaf_value[tree] = (
            settings.learning_rate * residual_sum / (hessian_sum + settings.l2)
        )
        margin += forest.leaf_value[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between observed values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= num_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, num_bins - 1).astype(int)
        ]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    flat_bins = binned + node * settings.bins

    def compute_child_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [np.bincount(bins, values, num_nodes * settings.bins) for bins in flat_bins]
        )
        left = (
            histograms.reshape(len(flat_bins), num_nodes, -1)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return left, left[:, :, -1:] - left

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + settings.l2)

    residual_sums = compute_child_sums(residual)
    hessian_sums = compute_child_sums(hessian)
    gain = sum(map(score_leaf, residual_sums, hessian_sums)) - score_leaf(
        sum(residual_sums), sum(hessian_sums)
    )
    gain = np.where(
        np.minimum(*hessian_sums) >= settings.min_leaf_weight, gain, 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
    return feature, np.where(
        gain.max(axis=1) > settings.min_gain, split_bin, settings.bins - 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _log_odds(probability: float) -> float:
    probability = np.clip(probability, MIN_RATE, 1 - MIN_RATE)
    return float(np.log(probability / (1 - probability)))


class Calibration(NamedTuple):
    """Non-decreasing mapping from raw scores to observed rates. Defaults to the identity."""

    scores: tuple[float, ...] = (0.0, 1.0)
    rates: tuple[float, ...] = (0.0, 1.0)

    def apply(self, scores: np.ndarray) -> np.ndarray:
        """Calibrate scores by linear interpolation, clamping to the curve's endpoints."""
        return np.interp(scores, self.scores, self.rates)


def fit_isotonic(scores: np.ndarray, targets: np.ndarray) -> Calibration:
    """Fit a least-squares isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    distinct, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    blocks = []
    for high, total, count in zip(distinct, np.bincount(inverse, targets), counts):
        low, rate = high, total / count
        while blocks and blocks[-1][0] >= rate:
            prev_rate, prev_count, low, _ = blocks.pop()
            total = total + prev_rate * prev_count
            count = count + prev_count
            rate = total / count
        blocks.append((rate, count, low, high))
    points = {
        endpoint: rate for rate, _, low, high in blocks for endpoint in (low, high)
    }
    return Calibration(tuple(points), tuple(points.values()))
