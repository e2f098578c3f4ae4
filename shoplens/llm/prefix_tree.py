"""Task-local stage of the Jaccard join: index one block of sets in a trie and probe it with another block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from shoplens.llm.words import lengths_to_offsets, find_run_starts


@dataclass(frozen=True)
class SetBlock:
    """A block of sets, each encoded as an ascending array of non-negative global element ranks.

    Elements unique to a single set are omitted from `sets` but still counted in `sizes`.
    """

    sets: list[np.ndarray]
    sizes: np.ndarray


@dataclass
class TrieNode:
    """A node of a path-compressed trie, with pruning bounds for all sets in its subtree."""

    edge: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int] = field(default_factory=list)
    children: list[TrieNode] = field(default_factory=list)


def build_trie(block: SetBlock) -> TrieNode:
    """Build a trie from the sets in `block` and return its root."""
    order = sorted(
        range(len(block.sets)),
        key=lambda set_id: block.sets[set_id].astype(">i8").tobytes(),
    )
    paths = [block.sets[set_id] for set_id in order]
    sizes = block.sizes[order].tolist()
    lengths = [len(path) for path in paths]
    prefix_lengths = [
        _common_prefix_length(first, second) for first, second in pairwise(paths)
    ]
    roots: list[TrieNode] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = min(prefix_lengths[low : high - 1], default=lengths[low])
        node = TrieNode(
            paths[low][parent_depth:depth],
            min(sizes[low:high]),
            max(lengths[low:high]) - depth,
        )
        siblings.append(node)
        split_points = [
            i + 1 for i in range(low, high - 1) if prefix_lengths[i] == depth
        ]
        for start, stop in pairwise([low, *split_points, high]):
            if lengths[start] == depth:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, stop, depth))
    return roots[0]


def find_similar_sets(
    indexed: SetBlock, probes: SetBlock, owned_elements: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, probe indices) for pairs with a Jaccard similarity of at least `threshold`.

    Only pairs whose first common element is in `owned_elements` are reported. All probes traverse the trie together,
    so the overlap with a shared prefix is computed only once. A probe is pruned from a subtree as soon as too few
    elements remain on either side to reach the threshold.
    """
    elements = np.sort(np.concatenate(indexed.sets + probes.sets))
    elements = elements[find_run_starts(elements)]
    bitsets = _ProbeBitsets(probes, elements, owned_elements)
    # Rewrite overlap / (a + b - overlap) >= p / q as (p + q) * overlap >= p * (a + b) to avoid rounding errors.
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator

    stack = [
        (
            build_trie(indexed),
            np.arange(len(probes.sets)),
            np.zeros(len(probes.sets), np.int64),
        )
    ]
    while stack:
        node, probe_ids, overlap = stack.pop()
        if len(node.edge):
            edge = np.searchsorted(elements, node.edge)
            edge_overlap, first_match_unowned = bitsets.meet(probe_ids, edge)
            is_eligible = (overlap > 0) | ~first_match_unowned
            overlap = overlap + edge_overlap
            max_overlap = overlap + np.minimum(
                bitsets.remaining(probe_ids, edge[-1]), node.longest_rest
            )
            is_candidate = is_eligible & (
                overlap_factor * max_overlap
                >= size_factor * (probes.sizes[probe_ids] + node.smallest_size)
            )
            probe_ids, overlap = probe_ids[is_candidate], overlap[is_candidate]
        if len(probe_ids):
            for set_id in node.ending:
                yield set_id, probe_ids[
                    overlap_factor * overlap
                    >= size_factor * (probes.sizes[probe_ids] + indexed.sizes[set_id])
                ]
            stack += [(child, probe_ids, overlap) for child in node.children]


class _ProbeBitsets:
    """Probe sets encoded as bitsets, with one row per set and one bit per entry of `elements`."""

    def __init__(
        self, block: SetBlock, elements: np.ndarray, owned_elements: np.ndarray
    ):
        lengths = [len(members) for members in block.sets]
        rows = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.searchsorted(elements, np.concatenate(block.sets))
        self.width = len(elements)
        self.ends = lengths_to_offsets(lengths)[1:]
        self.cells = rows * self.width + positions
        self.bits = np.zeros((len(lengths), self.width // 64 + 1), np.uint64)
        np.add.at(self.bits, (rows, positions // 64), _bit_mask(positions))
        self.owned = np.zeros(self.bits.shape[1], np.uint64)
        owned_positions = np.searchsorted(elements, owned_elements)
        np.bitwise_or.at(self.owned, owned_positions // 64, _bit_mask(owned_positions))

    def meet(
        self, probe_ids: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's intersection size with `edge`, and whether its first common element is unowned."""
        word_starts = find_run_starts(edge // 64)
        word_indices = edge[word_starts] // 64
        intersection = self.bits[probe_ids[:, None], word_indices] & np.add.reduceat(
            _bit_mask(edge), word_starts
        )
        first_nonzero = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(probe_ids)), first_nonzero]
        return (
            np.bitwise_count(intersection).sum(axis=1, dtype=np.int64),
            word & -word & ~self.owned[word_indices[first_nonzero]] != 0,
        )

    def remaining(self, probe_ids: np.ndarray, position: int) -> np.ndarray:
        """Count each probe's elements after `position`."""
        return self.ends[probe_ids] - np.searchsorted(
            self.cells, probe_ids * self.width + position, "right"
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions % 64).astype(np.uint64)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
