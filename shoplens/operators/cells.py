"""Spatial indexing for the nearest-neighbour join: k-d tree partitioning into cells and k-NN search within a cell."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

POINTS_PER_BLOCK = 256
QUERIES_PER_BATCH = 256
LEAF = -1

# Lower and upper corners of each node's bounding box.
BoundingBoxes = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DistanceMetric:
    """Manhattan (`power` 1) or Euclidean (`power` 2) distance, with the sum over dimensions multiplied by `scale`."""

    power: int = 2
    scale: float = 1.0

    def between(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the pairwise distance matrix between `queries` and `points`."""
        return self._length(
            query_coords[:, None] - point_coords
            for query_coords, point_coords in zip(queries.T, points.T, strict=True)
        )

    def to_box(
        self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return each query's distance to a box: a lower bound for any point inside it, even with floating-point rounding."""
        return self._length(
            iter(np.maximum(np.maximum(lower - queries, queries - upper), 0).T)
        )

    def _length(self, differences: Iterator[np.ndarray]) -> np.ndarray:
        magnitude = np.square if self.power == 2 else np.abs
        total = magnitude(next(differences))
        for difference in differences:
            total += magnitude(difference, out=difference)
        total *= self.scale
        return np.sqrt(total) if self.power == 2 else total


@dataclass(frozen=True)
class KDTreeIndex:
    """One k-d tree per search space. Node `s` is the root for space `s`, and the leaves are the cells.

    A node routes a vector to `child` if its value on `axis` is at most `threshold`, otherwise to `child + 1`.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def grow(
        cls, vectors_by_space: Sequence[np.ndarray], leaf_size: int
    ) -> KDTreeIndex:
        """Build the index, splitting until each leaf holds at most `leaf_size` vectors or only identical ones."""
        node_vectors, nodes = list(vectors_by_space), []
        while len(nodes) < len(node_vectors):
            vectors, node_vectors[len(nodes)] = node_vectors[len(nodes)], None
            split = (
                _find_best_split(vectors, leaf_size // 8)
                if len(vectors) > leaf_size
                else None
            )
            nodes.append((*split, len(node_vectors)) if split else (0, 0.0, LEAF))
            if split:
                left_mask = vectors[:, split[0]] <= split[1]
                node_vectors += [vectors[left_mask], vectors[~left_mask]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    @property
    def has_cuts(self) -> bool:
        """Whether any space is split into more than one cell."""
        return bool((self.child != LEAF).any())

    def locate(self, vectors: np.ndarray, space_ids: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each vector."""
        node_ids = space_ids.astype(np.int32)
        while len(active_idx := np.flatnonzero(self.child[node_ids] != LEAF)):
            active_nodes = node_ids[active_idx]
            node_ids[active_idx] = self.child[active_nodes] + (
                vectors[active_idx, self.axis[active_nodes]]
                > self.threshold[active_nodes]
            )
        return node_ids

    def boxes(
        self, cell_ids: np.ndarray, cell_lower: np.ndarray, cell_upper: np.ndarray
    ) -> BoundingBoxes:
        """Compute every node's bounding box from those of the non-empty cells. Empty nodes are at infinite distance."""
        lower = np.full((len(self.child), cell_lower.shape[1]), np.inf)
        upper = -lower
        lower[cell_ids], upper[cell_ids] = cell_lower, cell_upper
        for node_id in np.flatnonzero(self.child != LEAF)[::-1]:
            children = slice(self.child[node_id], self.child[node_id] + 2)
            lower[node_id], upper[node_id] = lower[children].min(axis=0), upper[
                children
            ].max(axis=0)
        return lower, upper

    def other_cells_within(
        self,
        boxes: BoundingBoxes,
        space_id: int,
        home_cell: int,
        queries: np.ndarray,
        radius: np.ndarray,
        metric: DistanceMetric,
    ) -> list[np.ndarray]:
        """For each query, return the non-empty cells other than `home_cell` whose bounding box is within its `radius`."""
        query_idx = np.arange(len(queries))
        node_ids = np.full(len(queries), space_id)
        matches = []
        while len(query_idx):
            box_distances = metric.to_box(
                queries[query_idx], boxes[0][node_ids], boxes[1][node_ids]
            )
            is_candidate = (
                (box_distances <= radius[query_idx])
                & (boxes[0][node_ids, 0] < np.inf)
                & (node_ids != home_cell)
            )
            should_descend = is_candidate & (self.child[node_ids] != LEAF)
            matches.append(
                np.stack([query_idx, node_ids])[:, is_candidate & ~should_descend]
            )
            query_idx = np.repeat(query_idx[should_descend], 2)
            node_ids = (self.child[node_ids[should_descend], None] + [0, 1]).ravel()
        query_idx, cell_ids = np.concatenate(matches, axis=1).astype(np.int32)
        return np.split(
            cell_ids[query_idx.argsort()],
            np.bincount(query_idx, minlength=len(queries)).cumsum()[:-1],
        )


def iter_query_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield query indices in batches to bound the memory used by the distance matrix."""
    return (
        indices[start : start + QUERIES_PER_BATCH]
        for start in range(0, len(indices), QUERIES_PER_BATCH)
    )


def search_cell(
    queries: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    k: int,
    metric: DistanceMetric,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's `k` nearest `points` within its `radius`, breaking ties by lowest point index.

    Returns the query indices, point indices and distances of the matches, followed by each query's updated radius.
    Points are partitioned into blocks, and each query skips blocks that cannot improve its current top k.
    """
    tree = KDTreeIndex.grow([points], POINTS_PER_BLOCK)
    point_block_ids, query_block_ids = (
        tree.locate(vectors, np.zeros(len(vectors))) for vectors in (points, queries)
    )
    indices_by_block = {
        block_id: np.flatnonzero(point_block_ids == block_id)
        for block_id in np.unique(point_block_ids)
    }
    top_k_distances = np.repeat(radius[:, None], k, axis=1)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for is_home_block in (True, False):
        for block_id, block_indices in indices_by_block.items():
            vectors = np.asfortranarray(points[block_indices])
            query_mask = (query_block_ids == block_id) == is_home_block
            if not is_home_block:
                query_mask &= (
                    metric.to_box(queries, vectors.min(axis=0), vectors.max(axis=0))
                    <= top_k_distances[:, -1]
                )
            for batch in iter_query_batches(np.flatnonzero(query_mask)):
                distances = metric.between(queries[batch], vectors)
                top_k_distances[batch] = np.partition(
                    np.hstack([top_k_distances[batch], distances]), k - 1, axis=1
                )[:, :k]
                row_idx, col_idx = np.nonzero(distances <= top_k_distances[batch, -1:])
                matches.append(
                    (
                        batch[row_idx],
                        block_indices[col_idx],
                        distances[row_idx, col_idx],
                    )
                )
    query_idx, point_idx, match_distances = map(
        np.concatenate, zip(*matches, strict=True)
    )
    selected = np.flatnonzero(match_distances <= top_k_distances[query_idx, -1])
    selected = selected[
        np.lexsort(
            (point_idx[selected], match_distances[selected], query_idx[selected])
        )
    ]
    selected = selected[
        np.arange(len(selected))
        - np.searchsorted(query_idx[selected], query_idx[selected])
        < k
    ]
    return (
        query_idx[selected],
        point_idx[selected],
        match_distances[selected],
        top_k_distances[:, -1],
    )


def _find_best_split(
    vectors: np.ndarray, min_child_size: int
) -> tuple[int, float] | None:
    """Return a median split on the highest-variance axis, preferring one with at least `min_child_size` vectors per side."""
    fallback = None
    for axis in np.argsort(-vectors.var(axis=0), kind="stable"):
        values, counts = np.unique(vectors[:, axis], return_counts=True)
        if len(values) < 2:
            continue
        left_sizes = np.cumsum(counts)[:-1]
        smaller_child_sizes = np.minimum(left_sizes, len(vectors) - left_sizes)
        split = (int(axis), float(values[smaller_child_sizes.argmax()]))
        if smaller_child_sizes.max() >= min_child_size:
            return split
        fallback = fallback or split
    return fallback
