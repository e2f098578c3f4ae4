"""Squared-error split finding on one group of binned rows, used to grow the subtrees of a random forest.

Nodes are stored in level order, roots first, with the two children of each split following in split order. Each node
has a feature index, or `LEAF`, and a value: the last bin that goes left for a split, or the mean label for a leaf.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
LEAF = -1
# A gain below this fraction of a node's squared error is treated as rounding error.
NEGLIGIBLE_GAIN = 1e-12


@dataclass(frozen=True)
class SplitParams:
    """The maximum `levels` to add, the number of features sampled per node, and the minimum rows per leaf."""

    levels: int
    tried_features: int
    min_leaf_rows: int


def compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return the edges of at most `BINS` roughly equal-frequency bins, placed midway between adjacent values."""
    distinct_values, counts = np.unique(values, return_counts=True)
    edges = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) <= BINS:
        return edges.tolist()
    # When several edges fall on the same frequent value, shift the duplicates to the values after it.
    edge_ranks = np.arange(1, BINS)
    edge_indices = (
        np.maximum.accumulate(
            np.searchsorted(np.cumsum(counts), edge_ranks * len(values) / BINS)
            - edge_ranks
        )
        + edge_ranks
    )
    return edges[np.unique(np.minimum(edge_indices, len(edges) - 1))].tolist()


def split_nodes(
    node_ids: np.ndarray,
    bins: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    params: SplitParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow subtrees from the roots in `node_ids`. Return the node features, node values and total gain per feature."""
    num_features = bins.shape[1]
    flat_bins = bins.ravel()
    y = y.copy()
    weights = weights.astype(float)
    row_offsets = np.arange(len(y)) * num_features
    node_features = []
    node_values = []
    feature_gains = np.zeros(num_features)
    bin_counts = bins.max(axis=0).astype(np.intp) + 1
    while len(node_ids):
        node_sizes = np.bincount(node_ids, weights)
        # Offset each node's labels by one of its own labels, so a node with identical labels has exactly zero error.
        reference_labels = np.empty(len(node_sizes))
        reference_labels[node_ids] = y
        label_offsets = y - reference_labels.take(node_ids)
        mean_offsets = np.bincount(node_ids, weights * label_offsets) / node_sizes
        level_features = np.full(len(node_sizes), LEAF, np.int32)
        level_values = reference_labels + mean_offsets
        node_features.append(level_features)
        node_values.append(level_values)
        if len(node_features) > params.levels:
            break
        residuals = label_offsets - mean_offsets.take(node_ids)
        # Pack each row's weight and weighted residual into one complex number so that a single pass sums both.
        row_stats = np.empty(len(node_ids), complex)
        row_stats.real, row_stats.imag = weights, weights * residuals
        node_sse = np.bincount(node_ids, row_stats.imag * residuals)
        is_splittable = (node_sse > 0) & (node_sizes >= 2 * params.min_leaf_rows)

        active_nodes = np.flatnonzero(is_splittable)
        node_ids, row_offsets, y, weights, row_stats = _filter_rows_by_node(
            is_splittable, node_ids, row_offsets, y, weights, row_stats
        )
        row_slots = (np.cumsum(is_splittable) - 1).take(node_ids)
        node_sizes = node_sizes[active_nodes]
        best_gains = NEGLIGIBLE_GAIN * node_sse[active_nodes]
        rows_before = np.cumsum(node_sizes) - node_sizes
        node_slots = np.arange(len(active_nodes))
        for candidate_features in _sample_features(
            len(active_nodes), num_features, params.tried_features, rng
        ):
            bins_per_node = bin_counts.take(candidate_features)
            bin_offsets = np.cumsum(bins_per_node) - bins_per_node
            histogram = np.zeros(bins_per_node.sum(), complex)
            np.add.at(
                histogram,
                bin_offsets.take(row_slots)
                + flat_bins.take(candidate_features.take(row_slots) + row_offsets),
                row_stats,
            )
            nonempty_bins = np.flatnonzero(histogram.real > 0)
            # Each node's residuals sum to 0, so a single cumulative sum works across all nodes.
            bin_slots, cumulative_stats = node_slots.repeat(bins_per_node).take(
                nonempty_bins
            ), np.cumsum(histogram.take(nonempty_bins))
            total_size, left_size = node_sizes.take(
                bin_slots
            ), cumulative_stats.real - rows_before.take(bin_slots)
            valid_splits = np.flatnonzero(
                np.minimum(left_size, total_size - left_size) >= params.min_leaf_rows
            )
            bin_slots, total_size, left_size, cumulative_stats = (
                array.take(valid_splits)
                for array in (bin_slots, total_size, left_size, cumulative_stats)
            )
            gain = (
                cumulative_stats.imag**2
                * total_size
                / (left_size * (total_size - left_size))
            )
            np.maximum.at(best_gains, bin_slots, gain)
            best_splits = np.flatnonzero(gain == best_gains.take(bin_slots))
            best_slots = bin_slots[best_splits]
            split_indices = valid_splits[best_splits]
            level_features[active_nodes[best_slots]] = candidate_features[best_slots]
            level_values[active_nodes[best_slots]] = (
                nonempty_bins[split_indices] + nonempty_bins[split_indices + 1] - 1
            ) // 2 - bin_offsets[best_slots]

        is_split = level_features != LEAF
        feature_gains += np.bincount(
            level_features[is_split], best_gains[is_split[active_nodes]], num_features
        )
        node_ids, row_offsets, y, weights = _filter_rows_by_node(
            is_split, node_ids, row_offsets, y, weights
        )
        node_ids = (2 * np.cumsum(is_split) - 2).take(node_ids) + (
            flat_bins.take(row_offsets + level_features.take(node_ids))
            > level_values.take(node_ids)
        )
    return np.concatenate(node_features), np.concatenate(node_values), feature_gains


def predict_leaf_values(
    node_ids: np.ndarray,
    bins: np.ndarray,
    node_features: np.ndarray,
    node_values: np.ndarray,
) -> np.ndarray:
    """Return the mean label of the leaf that each row reaches from its root in `node_ids`."""
    is_split = node_features != LEAF
    node_ids = node_ids.copy()
    left_child = len(node_features) - 2 * (is_split.sum() - np.cumsum(is_split) + 1)
    active_rows = np.arange(len(node_ids))
    while len(active_rows := active_rows[is_split[node_ids[active_rows]]]):
        current_nodes = node_ids[active_rows]
        node_ids[active_rows] = left_child[current_nodes] + (
            bins[active_rows, node_features[current_nodes]] > node_values[current_nodes]
        )
    return node_values[node_ids]


def _filter_rows_by_node(
    node_mask: np.ndarray, node_ids: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Filter `node_ids` and `columns` to the rows whose node is selected by `node_mask`."""
    if node_mask.all():
        return [node_ids, *columns]
    row_indices = np.flatnonzero(node_mask.take(node_ids))
    return [column.take(row_indices) for column in (node_ids, *columns)]


def _sample_features(
    num_nodes: int, num_features: int, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `count` features per node without replacement, as an array of shape (count, num_nodes).

    The feature index is stored in the low bits of each random key, because NumPy's sort is much faster than argsort.
    """
    keys = rng.bit_generator.random_raw((num_nodes, num_features))
    index_mask = np.uint64(2 ** num_features.bit_length() - 1)
    keys &= ~index_mask
    keys |= np.arange(num_features, dtype=np.uint64)
    keys.sort(axis=1)
    return (keys[:, :count].T & index_mask).astype(np.intp, order="C")
