"""A k-nearest-neighbour join between two large tables.

The vector space is partitioned into similarly sized cells, and both tables are shuffled by cell. Each query
first searches its own cell, which gives an upper bound on the distance to its k-th neighbour. It then probes
only the other cells whose bounding box is within that radius. Only the cell boundaries are broadcast, each
probe yields at most k rows, and the result is exact.

In high dimensions nearly every bounding box is within the radius; use `clustered_search` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shoplens.columns import get_existing_columns
from shoplens.execution import (
    broadcast_model,
    collect_bounded,
    materialize_bounded,
    materialize,
    get_shuffle_partitions,
)
from shoplens.operators.cells import (
    LEAF,
    BoundingBoxes,
    KDTreeIndex,
    DistanceMetric,
    iter_query_batches,
    search_cell,
)
from shoplens.operators.dedupe import top_n_per_key

QUERY_KEY = ("query_id", "space")
SAMPLE_PER_CELL = 64
# Approximate sample size for building the top of the tree on the driver. Executors split its leaves further.
TOP_TREE_SAMPLE_SIZE = 2**15
MAX_CELLS = 2_000_000


@dataclass(frozen=True)
class PartitionLayout:
    """Task sizing: the target points per cell, and the maximum queries and points in one cogroup."""

    cell_points: int = 4_096
    lane_queries: int = 50_000
    shard_points: int = 250_000


DEFAULT_LAYOUT = PartitionLayout()


@dataclass(frozen=True)
class PartitionedPoints:
    """Points with an assigned `cell`. `oversized` lists any cells that must be split into multiple shards."""

    points: DataFrame
    dimensions: int
    scales: tuple[float, ...]
    layout: PartitionLayout
    oversized: DataFrame | None

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        max_points_per_cell: int,
        dimensions: int,
        scales: Sequence[float],
        layout: PartitionLayout,
    ) -> PartitionedPoints:
        """Wrap `points_df` and detect oversized cells. `scales` holds one distance scale factor per space."""
        return cls(
            points_df,
            dimensions,
            tuple(scales),
            layout,
            _find_oversized_cells(points_df, max_points_per_cell, layout.shard_points),
        )

    def visit(
        self,
        probes_df: DataFrame,
        max_queries_per_cell: int,
        k: int,
        power: int,
        get_geometry: Callable[[], tuple[KDTreeIndex, BoundingBoxes]] | None = None,
    ) -> DataFrame:
        """Return each query's `k` nearest matches within its `radius` in the `cell` it probes.

        If `get_geometry` is given, also emit one row per query with the `next_cells` it still has to probe.
        """
        scales, dimensions = self.scales, self.dimensions
        payload_schema = self.points.drop("vector", "cell").schema
        schema = StructType([*probes_df.schema, *payload_schema])
        schema = (
            schema.add("distance", "double")
            .add("next_cells", ArrayType(IntegerType()))
            .toNullable()
        )
        empty_table = to_arrow_schema(schema).empty_table()

        def search_group(key: tuple, queries: pa.Table, points: pa.Table) -> pa.Table:
            if not queries.num_rows:
                return empty_table
            cell = key[0].as_py()
            shard = key[1].as_py()
            space = queries["space"][0].as_py()
            metric = DistanceMetric(power, scales[space])
            tables = [empty_table]
            vectors = as_matrix(queries["vector"], dimensions)
            radius = queries["radius"].to_numpy()
            if points.num_rows:
                points = points.sort_by("point_id")
                result = search_cell(
                    vectors, radius, as_matrix(points["vector"], dimensions), k, metric
                )
                query_indices, point_indices, distances, radius = result
                columns = {
                    name: queries[name].take(query_indices)
                    for name in (*QUERY_KEY, "cell")
                }
                columns |= {
                    name: points[name].take(point_indices)
                    for name in payload_schema.names
                }
                tables.append(pa.table(columns | {"distance": distances}))
            if get_geometry and shard == 0:
                (tree, boxes), next_cells = get_geometry(), []
                for batch in iter_query_batches(np.arange(len(vectors))):
                    next_cells += tree.other_cells_within(
                        boxes, space, cell, vectors[batch], radius[batch], metric
                    )
                columns = {name: queries[name] for name in (*QUERY_KEY, "vector")}
                tables.append(
                    pa.table(columns | {"radius": radius, "next_cells": next_cells})
                )
            return pa.concat_tables(tables, promote_options="permissive").cast(
                empty_table.schema
            )

        # Pair each salt bucket (`lane`) of a cell's queries with each shard of its points, so every group fits in a task.
        hot_cells_df = _find_oversized_cells(
            probes_df, max_queries_per_cell, self.layout.lane_queries
        )
        probes_df, points_df = _shard_oversized_cells(
            probes_df, self.points, hot_cells_df, "lane"
        )
        points_df, probes_df = _shard_oversized_cells(
            points_df, probes_df, self.oversized, "shard"
        )
        num_partitions = get_shuffle_partitions(probes_df.sparkSession)
        group_keys = ("cell", "shard", "lane")
        # Both sides may derive from the same table; toDF assigns the distinct attribute IDs that cogroup requires.
        probes_df, points_df = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
            for df in (probes_df, points_df)
        )
        return probes_df.cogroup(points_df).applyInArrow(search_group, schema)


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable index for exact k-NN search, with points partitioned into the cells of a k-d tree."""

    placed: PartitionedPoints
    tree: KDTreeIndex
    boxes: BoundingBoxes | None

    @classmethod
    def build(
        cls,
        points_df: DataFrame,
        dimensions: int,
        scales: Sequence[float] = (1.0,),
        layout: PartitionLayout = DEFAULT_LAYOUT,
        top_sample: int = TOP_TREE_SAMPLE_SIZE,
    ) -> NeighbourIndex:
        """Index `points_df`, which has `space`, a `point_id` unique per space, a finite `vector` and any payload columns.

        Spaces are independent searches that share the same passes over the data. They are numbered from 0, and
        each has a distance scale factor in `scales`. Cell boundaries come from a sample, but all points are indexed.
        """
        points_df = materialize(
            points_df.withColumn("space", F.col("space").cast("int"))
        )
        num_points = points_df.count()
        fraction = min(SAMPLE_PER_CELL / layout.cell_points, 1)
        leaf_size = min(SAMPLE_PER_CELL, layout.cell_points)
        sample_df = points_df.where(
            hash_sample_predicate(fraction, "space", "point_id")
        )
        top_sample_df = sample_df.where(
            hash_sample_predicate(top_sample / max(num_points, 1), "space", "point_id")
        )
        top_points = collect_bounded(
            top_sample_df.select("space", "vector"), 2 * top_sample, "sampled points"
        )
        vectors = as_matrix(top_points["vector"], dimensions)
        spaces = top_points["space"].to_numpy()
        tree = KDTreeIndex.grow(
            [vectors[spaces == space] for space in range(len(scales))], leaf_size
        )
        if fraction * num_points > top_sample:
            tree = _grow_subtrees(tree, sample_df, dimensions, leaf_size)
        assigned_df = points_df.withColumn("cell", _assign_cell(tree, dimensions)).drop(
            "space"
        )
        boxes = None
        if tree.has_cuts:
            assigned_df = materialize(assigned_df)
            boxes = _compute_bounding_boxes(assigned_df, tree, dimensions)
        return cls(
            PartitionedPoints.of(assigned_df, num_points, dimensions, scales, layout),
            tree,
            boxes,
        )

    def search(self, queries_df: DataFrame, k: int, power: int = 2) -> DataFrame:
        """Find the `k` nearest points for each query.

        `queries_df` has `space`, a bigint `query_id` unique per space, and `vector`. It is scanned several times,
        so it should be cheap to compute. The result has `space`, `query_id`, the point's columns, `distance` and
        the rank as `place`, and is partitioned by `query_id`. Ties are broken by the smaller `point_id`.
        """
        # Cogroup keys only match if they have the same type on both sides.
        queries_df = queries_df.select(F.col("space").cast("int"), "query_id", "vector")
        num_queries = queries_df.count()
        initial_probes_df = queries_df.withColumns(
            {
                "cell": _assign_cell(self.tree, self.placed.dimensions),
                "radius": F.lit(np.inf),
            }
        )
        if self.boxes is None:
            return nearest_matches(
                self.placed.visit(initial_probes_df, num_queries, k, power), k
            )
        first_pass_df = materialize(
            self.placed.visit(
                initial_probes_df,
                num_queries,
                k,
                power,
                broadcast_model((self.tree, self.boxes)),
            )
        )
        next_probes_df = first_pass_df.withColumn(
            "cell", F.explode("next_cells")
        ).select(*initial_probes_df.columns)
        second_pass_df = self.placed.visit(next_probes_df, num_queries, k, power)
        return nearest_matches(
            first_pass_df.where("next_cells IS NULL").unionByName(second_pass_df), k
        )


def nearest_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest matches per query across all probed cells, with their rank as `place`."""
    candidates_df = matches.drop("vector", "radius", "next_cells")
    repartitioned_df = candidates_df.repartition(
        get_shuffle_partitions(matches.sparkSession), "query_id"
    )
    return top_n_per_key(repartitioned_df, QUERY_KEY, ["distance", "point_id"], k)


def hash_sample_predicate(fraction: float, *keys: str) -> Column:
    """Return a predicate that deterministically samples about `fraction` of the rows by hashing `keys`."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1) < fraction * 2.0**63


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a NumPy matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=float).reshape(-1, dimensions)


def inverse_distance_mean(value: Column) -> Column:
    """Aggregate `value` as a mean weighted by 1 / `distance`, or as the mean of the exact matches if any exist."""
    distance = F.col("distance")
    weighted_mean = F.try_divide(
        F.sum(F.try_divide(value, distance)), F.sum(F.try_divide(F.lit(1.0), distance))
    )
    return F.coalesce(F.avg(F.when(distance == 0, value)), weighted_mean)


def _find_oversized_cells(
    df: DataFrame, max_rows_per_cell: int, limit: int
) -> DataFrame | None:
    """Return the cells with more than `limit` rows and the number of `parts` each needs, or None if there are none."""
    if max_rows_per_cell <= limit:
        return None
    shard_counts_df = df.groupBy("cell").agg(
        F.ceil(F.count("*") / limit).cast("int").alias("parts")
    )
    oversized_df = materialize_bounded(
        shard_counts_df.where("parts > 1"), MAX_CELLS, "overfull cells"
    )
    return None if oversized_df.isEmpty() else F.broadcast(oversized_df)


def _shard_oversized_cells(
    df: DataFrame, other_df: DataFrame, oversized_df: DataFrame | None, shard_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash each oversized cell of `df` into shards, numbered in `shard_col`, and replicate `other_df` to each shard."""
    if oversized_df is None:
        return df.withColumn(shard_col, F.lit(0)), other_df.withColumn(
            shard_col, F.lit(0)
        )
    num_shards = F.coalesce("parts", F.lit(1))
    shard_id = F.pmod(
        F.hash(*get_existing_columns(df, ["query_id", "point_id"])), num_shards
    )
    all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1))
    return (
        df.join(oversized_df, "cell", "left")
        .withColumn(shard_col, shard_id)
        .drop("parts"),
        other_df.join(oversized_df, "cell", "left")
        .withColumn(shard_col, all_shard_ids)
        .drop("parts"),
    )


def _grow_subtrees(
    top_tree: KDTreeIndex, sample_df: DataFrame, dimensions: int, leaf_size: int
) -> KDTreeIndex:
    """Build a subtree from the sampled points in each leaf of `top_tree` on the executors, and merge them into one tree."""

    def build_subtree(key: tuple, points: pa.Table) -> pa.Table:
        subtree = KDTreeIndex.grow([as_matrix(points["vector"], dimensions)], leaf_size)
        nodes = np.arange(len(subtree.child))
        return pa.table(
            {
                "leaf": np.full_like(nodes, key[0].as_py()),
                "node": nodes,
                **vars(subtree),
            }
        )

    points_by_leaf = sample_df.select(
        _assign_cell(top_tree, dimensions).alias("leaf"), "vector"
    ).groupBy("leaf")
    subtrees_df = points_by_leaf.applyInArrow(
        build_subtree, "leaf long, node long, axis long, threshold double, child long"
    )
    node_table = collect_bounded(subtrees_df, 2 * MAX_CELLS, "nodes").sort_by(
        [("leaf", "ascending"), ("node", "ascending")]
    )
    leaf, node, axis, threshold, child = (
        column.to_numpy() for column in node_table.columns
    )
    # Each subtree's root replaces the corresponding leaf, and its remaining nodes are appended in order.
    is_root = node == 0
    child = np.where(
        child == LEAF,
        LEAF,
        child - node + len(top_tree.child) - 1 + np.cumsum(~is_root),
    )
    merged_arrays = []
    for top_array, subtree_array in zip(
        vars(top_tree).values(), (axis, threshold, child), strict=True
    ):
        merged_arrays.append(np.concatenate([top_array, subtree_array[~is_root]]))
        merged_arrays[-1][leaf[is_root]] = subtree_array[is_root]
    return KDTreeIndex(*merged_arrays)


def _compute_bounding_boxes(
    points_df: DataFrame, tree: KDTreeIndex, dimensions: int
) -> BoundingBoxes:
    bound_exprs = [
        F.expr(
            f"array({', '.join(f'{bound}(vector[{axis}])' for axis in range(dimensions))})"
        ).alias(bound)
        for bound in ("min", "max")
    ]
    cell_bounds = collect_bounded(
        points_df.groupBy("cell").agg(*bound_exprs), MAX_CELLS, "cells"
    )
    return tree.boxes(
        cell_bounds["cell"].to_numpy(),
        *(as_matrix(cell_bounds[bound], dimensions) for bound in ("min", "max")),
    )


def _assign_cell(tree: KDTreeIndex, dimensions: int) -> Column:
    if not tree.has_cuts:
        return F.col("space")
    get_tree = broadcast_model(tree)

    @F.arrow_udf("int")
    def locate(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            get_tree().locate(as_matrix(vectors, dimensions), spaces.to_numpy())
        )

    return locate("space", "vector")
