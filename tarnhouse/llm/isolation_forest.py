"""Isolation forest anomaly detection: points that are isolated by few random splits are anomalous.

Based on Liu, Ting and Zhou, "Isolation forest" (2008). A tree trained on normal points only splits within their
range, so it would score a distant outlier like a point at the boundary. This variant therefore lets a path end early
at each node, with the probability that a split over the range extended to include the point would have isolated it.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays with one row per tree, where node i has children 2i and 2i + 1.

    A node splits ``feature`` at ``threshold``, within its samples' range from ``low`` to ``high``. ``steps`` is its
    contribution to the path length: 1 for a split, the expected remaining length for a leaf, and 0 below a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    usual_path: float

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: near 1 for paths much shorter than average, otherwise about 0.5 or less."""
        n_trees, n_nodes = self.feature.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        rows = np.arange(len(points))[:, None]
        node = np.ones((len(points), n_trees), np.int64)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(n_nodes.bit_length() - 1):
            index = tree_offsets + node
            path_length += survival_prob * self.steps.take(index)
            value = points[rows, self.feature.take(index)]
            low = self.low.take(index)
            high = self.high.take(index)
            distance_to_range = np.maximum(np.maximum(low - value, value - high), 0)
            survival_prob *= 1 - distance_to_range / (distance_to_range + high - low)
            node = 2 * node + (value >= self.threshold.take(index))
        return 2 ** (-path_length.mean(axis=1) / self.usual_path)


def fit_isolation_forest(
    points: np.ndarray,
    resolution: np.ndarray,
    n_trees: int = 100,
    points_per_tree: int = 256,
    seed: int = 0,
) -> IsolationForest:
    """Fit each tree on an independent random sample of up to ``points_per_tree`` points.

    ``resolution`` is the noise tolerance of each feature. Every split range is padded by it, so a feature
    that is constant in the training data can still distinguish small deviations from large ones.
    """
    rng = np.random.default_rng(seed)
    sample_size = min(points_per_tree, len(points))
    n_nodes = 2 ** (math.ceil(math.log2(points_per_tree)) + 1)
    shape = (n_trees, n_nodes)
    feature = np.zeros(shape, np.int64)
    steps = np.zeros(shape)
    threshold = np.zeros(shape)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)
    for tree in range(n_trees):
        stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, samples = stack.pop()
            if len(samples) <= 1 or 2 * node >= n_nodes:
                steps[tree, node] = _average_path_length(len(samples))
                continue
            index = (tree, node)
            split_feature = rng.integers(points.shape[1])
            values = samples[:, split_feature]
            feature[index], steps[index] = split_feature, 1
            low[index], high[index] = (
                values.min() - resolution[split_feature],
                values.max() + resolution[split_feature],
            )
            threshold[index] = rng.uniform(low[index], high[index])
            stack += [
                (2 * node, samples[values < threshold[index]]),
                (2 * node + 1, samples[values >= threshold[index]]),
            ]
    return IsolationForest(
        feature, threshold, low, high, steps, _average_path_length(sample_size) or 1.0
    )


def _average_path_length(n_samples: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_samples`` points."""
    return 2 * sum(1 / i for i in range(2, n_samples + 1))
