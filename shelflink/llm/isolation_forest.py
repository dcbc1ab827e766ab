"""Isolation forest (Liu, Ting and Zhou, 2008). Points isolated by fewer random splits get higher anomaly scores."""

import math

import numpy as np

_POINTS_PER_BATCH = 128


def expected_depth(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


class IsolationForest:
    """An ensemble of ``n_trees`` trees, each fitted on ``tree_rows`` rows sampled from the ``points`` matrix.

    Each split selects a feature with probability proportional to its range within the node, as in Guha et al., "Robust
    Random Cut Forest" (2016). Features must be on the same scale, so that rare but small deviations have little effect.
    A point outside a node's bounding box would have expanded it and been isolated with probability proportional to the
    added width. Path lengths account for this, so they also detect anomalies too rare to appear in any tree's sample.

    Trees are stored as complete binary trees in heap order, so traversal is vectorized across all points and trees.
    If a branch ends early, its remaining splits route all points left and have zero ``steps``.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_trees: int = 100,
        tree_rows: int = 256,
        seed: int = 0,
    ):
        tree_rows = min(tree_rows, len(points))
        self.height = math.ceil(math.log2(max(tree_rows, 2)))
        self.typical_depth = expected_depth(tree_rows + 1)
        shape = (n_trees, 2 << self.height)
        self.features = np.zeros(shape, np.int64)
        self.cuts = np.full(shape, np.inf)
        self.steps = np.zeros(shape)
        self.lows, self.highs = np.zeros((2, points.shape[1], *shape))
        rng = np.random.default_rng(seed)
        for tree in range(n_trees if tree_rows else 0):
            self._grow(
                tree, 1, points[rng.choice(len(points), tree_rows, replace=False)], rng
            )
        self._widths = (self.highs - self.lows).sum(axis=0)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        low, high = self.lows[:, tree, node], self.highs[:, tree, node] = points.min(
            axis=0
        ), points.max(axis=0)
        feature_ranges = high - low
        if node >> self.height or not feature_ranges.any():
            self.steps[tree, node] = expected_depth(len(points) + 1)
            return
        feature = rng.choice(
            len(feature_ranges), p=feature_ranges / feature_ranges.sum()
        )
        threshold = rng.uniform(low[feature], high[feature])
        self.features[tree, node], self.cuts[tree, node], self.steps[tree, node] = (
            feature,
            threshold,
            1,
        )
        right_mask = points[:, feature] > threshold
        for child, child_points in (
            (2 * node, points[~right_mask]),
            (2 * node + 1, points[right_mask]),
        ):
            if len(child_points):
                self._grow(tree, child, child_points, rng)

    def _descend(self, points: np.ndarray) -> np.ndarray:
        tree_offsets = np.arange(len(self.cuts)) * self.cuts.shape[1]
        rows = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(tree_offsets)), np.int64)
        lengths = np.zeros(nodes.shape)
        reach_prob = np.ones(nodes.shape)
        for _ in range(self.height + 1):
            indices = tree_offsets + nodes
            added_width = np.zeros(nodes.shape)
            for values, lows, highs in zip(points.T[:, :, None], self.lows, self.highs):
                added_width += np.maximum(
                    np.maximum(
                        lows.take(indices) - values, values - highs.take(indices)
                    ),
                    0,
                )
            steps = self.steps.take(indices)
            isolation_prob = (
                (steps > 0)
                * added_width
                / np.maximum(
                    added_width + self._widths.take(indices), np.finfo(float).tiny
                )
            )
            lengths += reach_prob * (isolation_prob + (1 - isolation_prob) * steps)
            reach_prob *= 1 - isolation_prob
            nodes = 2 * nodes + (
                points[rows, self.features.take(indices)] > self.cuts.take(indices)
            )
        return lengths.mean(axis=1)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the mean number of splits needed to isolate each row, as if it were in every tree's sample."""
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        return np.concatenate([self._descend(batch) for batch in batches])

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or less for inliers, up to 1 for outliers, and 0.5 without training data."""
        if not self.typical_depth:
            return np.full(len(points), 0.5)
        return 2 ** (-self.path_lengths(points) / self.typical_depth)
