"""Per-partition histograms of row counts and residuals by feature and bin, and split finding on the merged histograms.

Bin indices are bit-packed, several features per byte where they fit, so one count covers every feature in a byte. The
root is node 1, and the children of node n are 2n and 2n + 1. A split is a feature and the last bin that goes left.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from shoplens.ml.splits import BINS

ROOT = 1

# The (byte index, bit offset, bit width) of each feature's packed bin index.
Layout = list[tuple[int, int, int]]
Splits = dict[int, Sequence[int]]


def build_bit_layout(bin_edges: list[list[float]]) -> Layout:
    """Assign each feature to the first byte with enough free bits for its bin index."""
    used_bits, layout = [0] * len(bin_edges), []
    for bits in (len(feature_edges).bit_length() for feature_edges in bin_edges):
        byte = next(index for index, used in enumerate(used_bits) if used + bits <= 8)
        layout.append((byte, used_bits[byte], bits))
        used_bits[byte] += bits
    return layout


def pack_bins(
    vectors: np.ndarray, bin_edges: list[list[float]], layout: Layout
) -> np.ndarray:
    """Bin the feature vectors and pack the bin indices into a byte matrix with one column per input row."""
    packed_bins = np.zeros((max(layout)[0] + 1, len(vectors)), np.uint8)
    for (byte, shift, _), feature_edges, values in zip(
        layout, bin_edges, vectors.T, strict=True
    ):
        packed_bins[byte] |= (np.searchsorted(feature_edges, values) << shift).astype(
            np.uint8
        )
    return packed_bins


def iter_leaf_masks(
    packed_bins: np.ndarray, layout: Layout, splits: Splits, row_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf of the tree defined by `splits`, with a mask of the rows in `row_mask` that reach it."""
    stack = [(ROOT, row_mask)]
    while stack:
        node, node_mask = stack.pop()
        if node in splits:
            feature, split_bin = splits[node]
            byte, shift, bits = layout[feature]
            left_mask = node_mask & (
                (packed_bins[byte] & ((2**bits - 1) << shift)) <= (split_bin << shift)
            )
            stack += [(2 * node, left_mask), (2 * node + 1, node_mask ^ left_mask)]
        else:
            yield node, node_mask


def predict_tree(
    packed_bins: np.ndarray,
    layout: Layout,
    splits: Splits,
    node_values: dict[int, float],
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    predictions = np.empty(packed_bins.shape[1])
    for node, leaf_mask in iter_leaf_masks(
        packed_bins, layout, splits, np.ones(len(predictions), bool)
    ):
        predictions[np.flatnonzero(leaf_mask)] = node_values[node]
    return predictions


def compute_histograms(
    packed_bins: np.ndarray,
    layout: Layout,
    splits: Splits,
    leaves: list[int],
    row_mask: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return row counts and residual sums by feature and bin for each of `leaves`, over the rows in `row_mask`."""
    by_byte = np.empty((len(packed_bins), len(leaves), 2, 256))
    for node, leaf_mask in iter_leaf_masks(packed_bins, layout, splits, row_mask):
        if node in leaves:
            row_indices = np.flatnonzero(leaf_mask)
            leaf_residuals = residuals.take(row_indices)
            for histogram, byte_values in zip(
                by_byte[:, leaves.index(node)], packed_bins, strict=True
            ):
                leaf_bytes = byte_values.take(row_indices).astype(np.intp)
                histogram[0], histogram[1] = np.bincount(
                    leaf_bytes, minlength=256
                ), np.bincount(leaf_bytes, leaf_residuals, 256)
    by_bin = np.zeros((len(leaves), 2, len(layout), BINS))
    for feature, (byte, shift, bits) in enumerate(layout):
        by_bit_field = by_byte[byte].reshape(
            len(leaves), 2, 256 >> (shift + bits), 2**bits, 2**shift
        )
        by_bin[:, :, feature, : 2**bits] = np.einsum("nshbl->nsb", by_bit_field)
    return by_bin


@dataclass
class GrowingTree:
    """A regression tree grown one level at a time from the histograms of its `wanted` leaves, merged over all rows.

    Only the smaller child of each split needs a histogram; its sibling's is derived by subtraction from the parent's.
    A node's value is its mean residual times `weight`. Gains of at most `min_gain` are treated as rounding error.
    """

    depth: int
    weight: float
    tried_features: int
    random: np.random.Generator
    gains: np.ndarray
    splits: Splits = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)
    wanted: list[int] = field(default_factory=lambda: [ROOT])
    parents: dict[int, np.ndarray] = field(default_factory=dict)

    def grow(self, histograms: np.ndarray, min_gain: float) -> None:
        """Split each leaf of the deepest level on the feature and bin that reduce its squared error most."""
        node_histograms = dict(zip(self.wanted, histograms, strict=True))
        node_histograms |= {
            node ^ 1: self.parents[node // 2] - histogram
            for node, histogram in node_histograms.items()
            if node != ROOT
        }
        self.wanted, self.parents = [], node_histograms
        for node, (counts, sums) in sorted(node_histograms.items()):
            left_count = counts.cumsum(axis=1)
            left_sum = np.where(counts > 0, sums, 0).cumsum(axis=1)
            row_count = max(left_count[0, -1], 1)
            total_sum = left_sum[0, -1]
            self.values[node] = (
                float(self.weight * total_sum / row_count)
                if total_sum**2 / row_count > min_gain
                else 0.0
            )
            count_product = left_count * (row_count - left_count)
            gain = (
                (left_sum - left_count * (total_sum / row_count)) ** 2
                * row_count
                / np.where(count_product > 0, count_product, np.inf)
            )
            gain[self.random.permutation(len(gain))[self.tried_features :]] = 0
            best_split = divmod(int(gain.argmax()), BINS)
            if node.bit_length() > self.depth or gain[best_split] <= min_gain:
                continue
            self.splits[node] = best_split
            self.gains[best_split[0]] += gain[best_split]
            self.values[2 * node] = float(
                self.weight * left_sum[best_split] / left_count[best_split]
            )
            self.values[2 * node + 1] = float(
                self.weight
                * (total_sum - left_sum[best_split])
                / (row_count - left_count[best_split])
            )
            if node.bit_length() < self.depth:
                self.wanted.append(
                    2 * node + int(2 * left_count[best_split] > row_count)
                )
