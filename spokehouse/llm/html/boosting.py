"""Gradient-boosted decision trees for binary classification, stored as flat arrays for vectorised inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
LEARNING_RATE = 0.25
LEAF_PENALTY = 2.0
ROWS_PER_TREE = 8000
FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in 1-indexed heap order. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        count = values.shape[1]
        rows = np.arange(count)
        node = np.ones(count, np.intp)
        flat = values.ravel()
        offsets = self.features * count
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (flat[offsets[node] + rows] > self.thresholds[node])
        return self.leaves[node - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each sample in a matrix of shape (features, samples)."""
        return sum(tree.predict(values) for tree in self.trees)

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, rounds: int, depth: int
    ) -> BoostedTrees:
        """Minimise logistic loss, fitting each tree on a random feature subset and a gradient-weighted row sample."""
        rng = np.random.default_rng(0)
        log_odds = np.zeros(len(labels))
        trees = []
        edges = [_bin_edges(feature) for feature in values]
        binned = np.stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(edges, values, strict=True)
            ]
        )
        for _ in range(rounds):
            probability = 1 / (1 + np.exp(-log_odds))
            residuals = labels - probability
            hessians = probability * (1 - probability)
            sample_prob = (
                ROWS_PER_TREE * np.abs(residuals) / np.abs(residuals).sum()
            ).clip(max=1)
            rows = np.flatnonzero(rng.random(len(labels)) < sample_prob)
            feature_ids = rng.permutation(len(values))[
                : max(round(FEATURE_FRACTION * len(values)), 1)
            ]
            weighted_stats = (residuals / sample_prob)[rows], (hessians / sample_prob)[
                rows
            ]
            features, bins, leaves = _grow_tree(
                binned[np.ix_(feature_ids, rows)], *weighted_stats, depth
            )
            thresholds = [
                edges[feature][bin_id]
                for feature, bin_id in zip(feature_ids[features], bins, strict=True)
            ]
            trees.append(
                Tree(
                    feature_ids[features], np.array(thresholds), LEARNING_RATE * leaves
                )
            )
            log_odds += trees[-1].predict(values)
        return cls(tuple(trees))


def _bin_edges(feature: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``BINS`` bins: one per distinct value at low cardinality, otherwise quantiles."""
    edges = np.unique(feature)
    if len(edges) >= BINS:
        edges = np.unique(
            np.quantile(feature, np.arange(1, BINS) / BINS, method="lower")
        )
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level from histograms. Return the split features, split bins and leaf values."""
    feature_count, row_count = binned.shape
    features = np.zeros(2**depth, np.intp)
    bins = np.zeros(2**depth, np.intp)
    node = np.zeros(row_count, np.intp)
    bin_offsets = binned + np.arange(feature_count)[:, None] * BINS
    tiled_weights = [
        np.tile(weights, feature_count) for weights in (residuals, hessians)
    ]
    for width in (2**level for level in range(depth)):
        histogram_indices = (bin_offsets + node * feature_count * BINS).ravel()
        histograms = [
            np.bincount(histogram_indices, weights, width * feature_count * BINS)
            for weights in tiled_weights
        ]
        left_residual, left_hessian = np.reshape(
            histograms, (2, width, feature_count, BINS)
        ).cumsum(axis=-1)
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gain = left_residual**2 / (
            left_hessian + LEAF_PENALTY
        ) + right_residual**2 / (right_hessian + LEAF_PENALTY)
        features[width : 2 * width], bins[width : 2 * width] = np.divmod(
            gain.reshape(width, -1).argmax(axis=1), BINS
        )
        node = 2 * node + (
            binned[features[width + node], np.arange(row_count)] > bins[width + node]
        )
    return (
        features,
        bins,
        np.bincount(node, residuals, 2**depth)
        / (np.bincount(node, hessians, 2**depth) + LEAF_PENALTY),
    )
