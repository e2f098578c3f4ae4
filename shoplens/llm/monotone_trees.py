"""Gradient-boosted trees for binary classification with optional per-feature monotonic constraints.

Spark ML's trees don't support these constraints, so training runs on a bounded sample held in a NumPy matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoplens.llm.logistic import sigmoid

BINS = 64
L2_REGULARIZATION = 1.0
MIN_GAIN = 1e-3

# A leaf's left and right children point to itself, so traversal can run the same number of steps for every row.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored in a single `NODE_DTYPE` array; `roots` holds the index of each tree's root."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        constraints: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> FlatTrees:
        """Fit with logistic loss. Predictions are non-decreasing in features with constraint 1, non-increasing with -1.

        Unless both classes are present, no trees are built and the model predicts the smoothed positive rate.
        """
        weights = weights / weights.mean() if len(weights) else weights
        bias = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(0, NODE_DTYPE), np.zeros(0, np.int32), depth, bias)
        builder = _TreeBuilder(features, constraints, rate, np.full(len(labels), bias))
        roots = [builder.add_tree(labels, weights, depth) for _ in range(trees)]
        return cls(
            np.array(builder.nodes, NODE_DTYPE), np.array(roots, np.int32), depth, bias
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all rows and trees one level at a time."""
        feature, threshold, left, right, value = (
            self.nodes[name] for name in NODE_DTYPE.names
        )
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            node_ids = np.where(
                np.take_along_axis(features, feature[node_ids], axis=1)
                <= threshold[node_ids],
                left[node_ids],
                right[node_ids],
            )
        return sigmoid(self.bias + value[node_ids].sum(axis=1))


class _TreeBuilder:
    """Builds trees on binned features, appending to `nodes` and updating the per-row `margins` in place."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        rate: float,
        margins: np.ndarray,
    ):
        self.features = features
        self.directions = constraints
        self.rate = rate
        self.margins = margins
        self.bins = np.column_stack(
            [
                np.searchsorted(_compute_bin_edges(column), column)
                for column in features.T
            ]
        )
        self.nodes: list[tuple] = []

    def add_tree(self, labels: np.ndarray, weights: np.ndarray, depth: int) -> int:
        """Run one Newton boosting iteration and return the new tree's root index."""
        predicted = sigmoid(self.margins)
        gradient_stats = (
            np.array([labels - predicted, predicted * (1 - predicted)]) * weights
        )
        return self._grow(
            np.arange(len(labels)), gradient_stats, depth, (-np.inf, np.inf)
        )

    def _grow(
        self,
        rows: np.ndarray,
        gradient_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Append the subtree for `rows`, with leaf values clipped to `bounds`, and return its root index."""
        split = self._best_split(rows, gradient_stats, bounds) if depth else None
        if split is None:
            value = self.rate * float(
                _solve_leaf_value(gradient_stats[:, rows].sum(axis=1), bounds)[0]
            )
            self.margins[rows] += value
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1
        feature, split_bin, midpoint = split
        left_mask = self.bins[rows, feature] <= split_bin
        values = self.features[rows, feature]
        constraint = self.directions[feature]
        # Bound both children at `midpoint` so that deeper splits can't violate this split's monotonic constraint.
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        left_bounds, right_bounds = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (bounds, bounds),
        }[constraint]
        left = self._grow(rows[left_mask], gradient_stats, depth - 1, left_bounds)
        right = self._grow(rows[~left_mask], gradient_stats, depth - 1, right_bounds)
        self.nodes.append(
            (
                feature,
                (values[left_mask].max() + values[~left_mask].min()) / 2,
                left,
                right,
                0.0,
            )
        )
        return len(self.nodes) - 1

    def _best_split(
        self, rows: np.ndarray, gradient_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain valid split as (feature, last left bin, mean child value), or None."""
        num_features = self.bins.shape[1]
        flat_bins = (self.bins[rows] + BINS * np.arange(num_features)).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(stat, num_features), BINS * num_features)
            for stat in gradient_stats[:, rows]
        ]
        left_sums = np.reshape(histograms, (2, num_features, BINS)).cumsum(axis=2)
        totals = left_sums[:, :, -1:]
        (left_value, left_gain), (right_value, right_gain) = _solve_leaf_value(
            left_sums, bounds
        ), _solve_leaf_value(totals - left_sums, bounds)
        is_valid = self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - _solve_leaf_value(totals, bounds)[1], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > MIN_GAIN
            else None
        )


def _solve_leaf_value(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within `bounds` and its gain, given summed residuals and Hessians."""
    residual = sums[0]
    hessian = sums[1] + L2_REGULARIZATION
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced so that sparse tails can also be split."""
    fractions = np.linspace(0, 1, BINS // 2)[:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )
