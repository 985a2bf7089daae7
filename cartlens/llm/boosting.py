"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 64


@dataclass(frozen=True)
class Forest:
    """Node arrays of a tree ensemble. A row goes right if its feature exceeds the threshold; leaves are self-loops."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def chance(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over all rows and trees, one level per step."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            right_mask = (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = np.where(right_mask, self.right[nodes], self.left[nodes])
        return 1 / (1 + np.exp(-self.value[nodes].sum(1)))


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        quantile_indices = np.linspace(0, len(midpoints) - 1, 3 * _N_BINS // 4).astype(
            int
        )
        widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[
            : _N_BINS // 4 - 1
        ]
        midpoints = midpoints[np.union1d(quantile_indices, widest_gap_indices)]
    return np.pad(midpoints, (0, _N_BINS - len(midpoints)), constant_values=np.inf)


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Histogram-based Newton boosting with logistic loss. ``rate`` is the learning rate; ``l2`` regularizes leaves."""

    n_trees: int = 60
    depth: int = 3
    rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.1

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> Forest:
        """Fit a forest with per-feature monotonic constraints: 1 non-decreasing, -1 non-increasing, 0 unconstrained."""
        thresholds = np.array(
            [_compute_split_thresholds(column) for column in features.T]
        )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ]
        )
        log_odds = np.zeros(len(features))
        nodes = []
        roots = []

        def grow_tree(
            row_indices: np.ndarray,
            grad_hess: np.ndarray,
            depth: int,
            low: float,
            high: float,
        ) -> int:
            node = len(nodes)
            value = (
                self.rate * self._leaf(*grad_hess[:, row_indices].sum(1), low, high)[0]
            )
            nodes.append((0, np.inf, node, node, value))
            split = depth and self._best_split(
                bins[row_indices], grad_hess[:, row_indices], constraints, low, high
            )
            if not split:
                log_odds[row_indices] += value
                return node
            feature, split_bin, mid = split
            # Bound each subtree's leaf values at the midpoint so that deeper splits cannot violate monotonicity.
            bounds = (
                [(low, mid), (mid, high)][:: constraints[feature]]
                if constraints[feature]
                else [(low, high)] * 2
            )
            right_mask = bins[row_indices, feature] > split_bin
            left = grow_tree(row_indices[~right_mask], grad_hess, depth - 1, *bounds[0])
            right = grow_tree(row_indices[right_mask], grad_hess, depth - 1, *bounds[1])
            nodes[node] = (feature, thresholds[feature, split_bin], left, right, value)
            return node

        for _ in range(self.n_trees):
            probabilities = 1 / (1 + np.exp(-log_odds))
            grad_hess = np.array(
                [probabilities - labels, probabilities * (1 - probabilities)]
            )
            roots.append(
                grow_tree(
                    np.arange(len(features)), grad_hess, self.depth, -np.inf, np.inf
                )
            )
        return Forest(*map(np.array, zip(*nodes)), np.array(roots), self.depth)

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple:
        """Return the optimal leaf value within ``[low, high]`` and the resulting loss reduction."""
        value = np.clip(-gradient / (hessian + self.l2), low, high)
        return value, -value * (gradient + value * (hessian + self.l2) / 2)

    def _best_split(
        self,
        bins: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        low: float,
        high: float,
    ):
        """Return the best (feature, last left bin, child value midpoint), or None if no gain exceeds ``min_gain``."""
        n_features = bins.shape[1]
        flat_bins = (bins + np.arange(n_features) * _N_BINS).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(stat, n_features), n_features * _N_BINS)
            for stat in grad_hess
        ]
        left_sums = np.reshape(histograms, (2, n_features, _N_BINS)).cumsum(2)
        left_value, left_gain = self._leaf(*left_sums, low, high)
        right_value, right_gain = self._leaf(
            *(left_sums[:, :, -1:] - left_sums), low, high
        )
        gains = left_gain + right_gain - self._leaf(*grad_hess.sum(1), low, high)[1]
        gains[constraints[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > self.min_gain
            else None
        )
