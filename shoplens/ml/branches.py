"""Distributed training and storage of the lower levels of a deep random forest.

Spark ML holds every node in the driver JVM and shuffles a histogram per node and task, but a deep tree has about as
many nodes as rows. Spark ML therefore trains only the first few levels, the *forest top* (`crown`). Rows are then
shuffled by tree and *shard*, a contiguous range of the top's leaves, and each group is split further with the same
parameters into *subtrees*, which stay on the executors in a DataFrame. At prediction time, rows are routed the same way
and cogrouped with the subtrees. In both cases, rows are binned once for all trees.

Spark doesn't expose which rows it sampled for a tree, so the subtrees draw their own bootstrap sample from all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import (
    broadcast_model,
    collect_bounded,
    run_concurrently,
    materialize,
)
from shoplens.ml.samples import LABEL, PREDICTION
from shoplens.ml.splits import (
    BINS,
    LEAF,
    SplitParams,
    compute_bin_edges,
    predict_leaf_values,
    split_nodes,
)
from shoplens.operators.neighbours import as_matrix
from shoplens.sources.outputs import OutputFolder

MIN_CROWN_DEPTH, MAX_CROWN_DEPTH = 4, 12
ROWS_PER_TOP_LEAF = 16_000
ROWS_PER_SHARD = 100_000
ROWS_PER_RUN = 30_000
# Matches the sample size that Spark ML uses to compute its bin edges.
BIN_SAMPLE_ROWS = 10_000
# A shuffle holds each row once per tree, so large tables are processed a few trees at a time.
ROWS_PER_SHUFFLE = 8_000_000
MIN_TREES_PER_SHUFFLE = 3
MAX_CONCURRENT_TREE_BATCHES = 2
SHUFFLED_ROWS_PER_TASK = 1_000_000
GROUP_KEYS = ("tree", "shard")
SCHEMA = "tree int, shard int, gains array<double>, roots binary, features binary, numbers binary"
# One tree's prediction for the row at this offset within its chunk.
VOTE_DTYPE = np.dtype([("offset", "i4"), ("value", "f8")])


def crown_depth(rows: int) -> int:
    """Return the depth that Spark ML trains to: one more level per doubling of rows, to keep rows per leaf steady."""
    return min(
        max(math.ceil(math.log2(max(rows, 1) / ROWS_PER_TOP_LEAF)), MIN_CROWN_DEPTH),
        MAX_CROWN_DEPTH,
    )


@dataclass(frozen=True)
class ForestTop:
    """The nodes of a Spark ML forest, indexed across all trees, and the per-feature bin `edges` for its subtrees."""

    nodes: dict[str, np.ndarray]
    edges: list[list[float]]

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, edges: list[list[float]]
    ) -> ForestTop:
        """Read the forest top from the Spark ML model saved at `path`."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        columns = [
            "treeID AS tree",
            "id",
            "leftChild",
            "rightChild",
            PREDICTION,
            "rawCount",
            "gain * rawCount AS gain",
        ]
        split_columns = [
            "split.featureIndex AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        ]
        table = (
            nodes_df.selectExpr(*columns, *split_columns)
            .toArrow()
            .sort_by([("tree", "ascending"), ("id", "ascending")])
        )
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        # Assign each leaf to the shard of its middle row, so that a large leaf gets its own shard.
        leaf_sizes = np.where(nodes["feature"] == LEAF, nodes["rawCount"], 0)
        offsets = np.cumsum(leaf_sizes) - leaf_sizes
        midpoints = (
            offsets
            - offsets[np.arange(len(leaf_sizes)) - nodes["id"]]
            + leaf_sizes // 2
        )
        return cls(
            nodes | {"shard": (midpoints // ROWS_PER_SHARD).astype(np.int32)}, edges
        )

    @property
    def trees(self) -> int:
        """The number of trees."""
        return int(self.nodes["tree"][-1]) + 1

    @property
    def thresholds(self) -> list[np.ndarray]:
        """The sorted, distinct split thresholds of each feature across all trees. Spark ML uses fewer than `BINS`."""
        return [
            np.unique(self.nodes["threshold"][self.nodes["feature"] == feature])
            for feature in range(len(self.edges))
        ]

    def router(
        self, tree: int, thresholds: list[np.ndarray]
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that finds the leaves of `tree` for selected `rows` of features binned by `thresholds`."""
        root, end = np.searchsorted(self.nodes["tree"], np.int32([tree, tree + 1]))
        tree_nodes = {name: column[root:end] for name, column in self.nodes.items()}
        is_split = tree_nodes["feature"] != LEAF
        max_left_bin = np.zeros(end - root, np.uint8)
        for node in np.flatnonzero(is_split):
            max_left_bin[node] = thresholds[tree_nodes["feature"][node]].searchsorted(
                tree_nodes["threshold"][node]
            )
        # Make each leaf its own child, so that all rows can descend one level at a time.
        children = (
            np.where(
                is_split,
                [tree_nodes["leftChild"], tree_nodes["rightChild"]],
                tree_nodes["id"],
            )
            .T.astype(np.intp)
            .ravel()
        )
        feature = np.where(is_split, tree_nodes["feature"], 0).astype(np.intp)

        def find_leaves(threshold_bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
            node = np.zeros(len(rows), np.intp)
            row_offsets = rows * len(thresholds)
            while is_split.take(node).any():
                node = children.take(
                    2 * node
                    + (
                        threshold_bins.take(row_offsets + feature.take(node))
                        > max_left_bin.take(node)
                    )
                )
            return root + node

        return find_leaves

    def record(self, is_training: bool) -> np.dtype:
        """Return the structured dtype of a shuffled row."""
        extra_fields = (
            [(LABEL, "f8"), ("weight", "u1")] if is_training else [("offset", "i4")]
        )
        return np.dtype(
            [*extra_fields, ("leaf", "i4"), ("bins", "u1", (len(self.edges),))]
        )


@dataclass(frozen=True)
class ShardedForest:
    """A forest top (`crown`) and a `table` with each shard's subtrees and their per-feature `gains`."""

    crown: ForestTop
    table: DataFrame

    @classmethod
    def grow(
        cls,
        top_model: RandomForestRegressionModel,
        vectors_df: DataFrame,
        rule: SplitParams,
        seed: int,
        keep_nodes: bool = True,
    ) -> ShardedForest:
        """Extend the trees of `top_model` on its training data, `vectors_df`. Importances don't need `keep_nodes`."""
        train_df = vectors_df.select(LABEL, vector_to_array("features").alias("vector"))
        num_rows = train_df.count()
        path = OutputFolder.open(train_df.sparkSession, None).path("crown")
        top_model.write().save(path)
        sample_df = train_df.sample(min(BIN_SAMPLE_ROWS / num_rows, 1.0), seed)
        sample = as_matrix(
            collect_bounded(sample_df, 2 * BIN_SAMPLE_ROWS, "rows for bin edges")[
                "vector"
            ],
            top_model.numFeatures,
        )
        forest_top = ForestTop.read(
            train_df.sparkSession,
            path,
            [compute_bin_edges(values) for values in sample.T],
        )
        record_dtype, get_forest_top, seed = (
            forest_top.record(is_training=True),
            broadcast_model(forest_top),
            seed % 2**64,
        )
        chunks_df = _build_binned_chunks(
            train_df.withColumn("row", F.monotonically_increasing_id()),
            forest_top,
            is_training=True,
        )

        def grow_subtrees(key: tuple, blocks: pa.Table) -> pa.Table:
            tree = key[0].as_py()
            shard = key[1].as_py()
            records = _unpack_records(blocks, record_dtype)
            roots, node = np.unique(records["leaf"], return_inverse=True)
            rng = np.random.default_rng([seed, tree, shard, 1])
            features, node_values, gains = split_nodes(
                node, records["bins"], records[LABEL], records["weight"], rule, rng
            )
            packed = {
                "roots": [roots.tobytes()],
                "features": [features.tobytes()],
                "numbers": [node_values.tobytes()],
            }
            return pa.table(
                {"tree": [key[0]], "shard": [key[1]], "gains": [gains], **packed}
            )

        def grow_tree_batch(trees: range) -> DataFrame:
            shards = _group_by_shard(
                _build_shard_blocks(chunks_df, get_forest_top, trees, seed),
                num_rows * len(trees),
            )
            subtrees_df = shards.applyInArrow(grow_subtrees, SCHEMA)
            return (
                subtrees_df if keep_nodes else subtrees_df.select(*GROUP_KEYS, "gains")
            )

        return cls(
            forest_top,
            _compute_in_tree_batches(
                chunks_df.sparkSession, grow_tree_batch, forest_top.trees, num_rows
            ),
        )

    def transform(self, df: DataFrame, vector: Column) -> DataFrame:
        """Add the `prediction` column: the mean over all trees for the feature array `vector`."""
        return self._predicted(
            materialize(df.withColumn("_row", F.monotonically_increasing_id())), vector
        )

    def predictions(self, vectors_df: DataFrame) -> DataFrame:
        """Return `label` and `prediction` for `vectors_df`, which must be materialized so its row order is stable."""
        indexed_df = vectors_df.withColumn("_row", F.monotonically_increasing_id())
        return self._predicted(indexed_df, vector_to_array("features")).select(
            LABEL, PREDICTION
        )

    def importances(self) -> np.ndarray:
        """Return each feature's share of the squared-error reduction, averaged over trees, as Spark ML defines it."""
        nodes = self.crown.nodes
        gains = np.zeros((self.crown.trees, len(self.crown.edges)))
        is_split = nodes["feature"] != LEAF
        np.add.at(
            gains,
            (nodes["tree"][is_split], nodes["feature"][is_split]),
            nodes["gain"][is_split],
        )
        subtree_gains_df = (
            self.table.select("tree", F.posexplode("gains"))
            .groupBy("tree", "pos")
            .sum("col")
        )
        tree, feature, gain = (
            column.to_numpy()
            for column in collect_bounded(subtree_gains_df, gains.size, "gains").columns
        )
        gains[tree, feature] += gain
        totals = gains.sum(axis=1, keepdims=True)
        shares = (gains / np.where(totals > 0, totals, 1)).sum(axis=0)
        return shares / (shares.sum() or 1)

    def _predicted(self, indexed_df: DataFrame, vector: Column) -> DataFrame:
        """Add `prediction`. Votes are regrouped by chunk in packed blocks, avoiding a Spark row per (row, tree) pair."""
        features_df = indexed_df.select(
            F.col("_row").alias("row"), vector.alias("vector")
        )
        record_dtype = self.crown.record(is_training=False)
        get_forest_top = broadcast_model(self.crown)
        chunks_df = _build_binned_chunks(features_df, self.crown, is_training=False)
        num_rows = indexed_df.count()

        def predict_shard(blocks: pa.Table, subtrees: pa.Table) -> pa.Table:
            records = _unpack_records(blocks, record_dtype)
            blocks = blocks.sort_by("first")
            votes = np.empty(len(records), VOTE_DTYPE)
            votes["offset"], votes["value"] = (
                records["offset"],
                get_forest_top().nodes[PREDICTION][records["leaf"]],
            )
            for packed in subtrees.to_pylist():
                roots, features = (
                    np.frombuffer(packed[name], np.int32)
                    for name in ("roots", "features")
                )
                # A leaf of the forest top that wasn't split further keeps its own prediction.
                subtree_rows = np.flatnonzero(
                    np.isin(records["leaf"], roots[features[: len(roots)] != LEAF])
                )
                node = np.searchsorted(roots, records["leaf"][subtree_rows])
                bins = records["bins"].take(subtree_rows, axis=0)
                votes["value"][subtree_rows] = predict_leaf_values(
                    node, bins, features, np.frombuffer(packed["numbers"])
                )
            block_sizes = (
                pc.binary_length(blocks["block"]).to_numpy() // record_dtype.itemsize
            )
            return pa.table(
                {"first": blocks["first"], "block": _pack_records(votes, block_sizes)}
            )

        def sum_votes(key: tuple, blocks: pa.Table) -> pa.Table:
            votes = np.frombuffer(b"".join(blocks["block"].to_pylist()), VOTE_DTYPE)
            return pa.table(
                {
                    "first": [key[0]],
                    "sums": [np.bincount(votes["offset"], votes["value"])],
                }
            )

        def predict_tree_batch(trees: range) -> DataFrame:
            subtrees_df = self.table.where(
                F.col("tree").between(trees[0], trees[-1])
            ).drop("gains")
            blocks_df = _build_shard_blocks(chunks_df, get_forest_top, trees)
            num_shuffled_rows = num_rows * len(trees)
            cogrouped = _group_by_shard(blocks_df, num_shuffled_rows).cogroup(
                _group_by_shard(subtrees_df, num_shuffled_rows)
            )
            votes_df = cogrouped.applyInArrow(
                predict_shard, "first bigint, block binary"
            )
            return votes_df.groupBy("first").applyInArrow(
                sum_votes, "first bigint, sums array<double>"
            )

        chunk_sums_df = _compute_in_tree_batches(
            chunks_df.sparkSession, predict_tree_batch, self.crown.trees, num_rows
        )
        row_sums_df = chunk_sums_df.select("first", F.posexplode("sums")).selectExpr(
            "first + pos AS _row", "col AS value"
        )
        predictions_df = row_sums_df.groupBy("_row").agg(
            (F.sum("value") / self.crown.trees).alias(PREDICTION)
        )
        return indexed_df.join(predictions_df.hint("merge"), "_row").drop("_row")


def _compute_in_tree_batches(
    spark: SparkSession, compute: Callable[[range], DataFrame], trees: int, rows: int
) -> DataFrame:
    """Run `compute` on batches of trees and union the results, releasing each batch's shuffle files as it finishes.

    Batches overlap, so that cores don't sit idle waiting for a batch's straggler task.
    """
    batch_size = max(ROWS_PER_SHUFFLE // max(rows, 1), MIN_TREES_PER_SHUFFLE)
    batches = [
        range(tree_ids[0], tree_ids[-1] + 1)
        for tree_ids in np.array_split(np.arange(trees), math.ceil(trees / batch_size))
    ]

    def materialize_batch(batch: range) -> DataFrame:
        return materialize(compute(batch), release_shuffles=True)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(materialize_batch, batch) for batch in batches],
            MAX_CONCURRENT_TREE_BATCHES,
        ),
    )


def _build_binned_chunks(
    rows: DataFrame, forest_top: ForestTop, is_training: bool
) -> DataFrame:
    """Pack consecutive rows into chunks: the `first` row ID, the `records`, and their threshold bins (`places`)."""
    record_dtype = forest_top.record(is_training)
    edges = forest_top.edges
    thresholds = forest_top.thresholds

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            vectors = np.asfortranarray(as_matrix(chunk["vector"], len(edges)))
            records = np.zeros(len(chunk), record_dtype)
            records["bins"] = _bin_features(vectors, edges)
            if is_training:
                records[LABEL] = chunk[LABEL].to_numpy()
            else:
                records["offset"] = np.arange(len(chunk))
            packed = {
                "records": [records.tobytes()],
                "places": [_bin_features(vectors, thresholds).tobytes()],
            }
            yield pa.record_batch({"first": [chunk["row"][0].as_py()], **packed})

    return materialize(
        rows.mapInArrow(pack_chunks, "first bigint, records binary, places binary")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= ROWS_PER_RUN:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _bin_features(vectors: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, vectors.T, strict=True)
        ],
        np.uint8,
    ).T


def _build_shard_blocks(
    chunks_df: DataFrame,
    get_forest_top: Callable[[], ForestTop],
    trees: range,
    seed: int | None = None,
) -> DataFrame:
    """Pack the rows of each chunk into blocks by tree and shard. With a `seed`, draw a bootstrap sample per tree."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest_top = get_forest_top()
        rngs = {}
        is_training = seed is not None
        thresholds = forest_top.thresholds
        shard_by_node = forest_top.nodes["shard"]
        routers = {tree: forest_top.router(tree, thresholds) for tree in trees}
        # Downcast, because NumPy uses radix sort for narrow integer types.
        shard_by_node = shard_by_node.astype(np.min_scalar_type(shard_by_node.max()))
        for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
            first_row_id = chunk["first"].as_py()
            threshold_bins = np.frombuffer(chunk["places"].as_buffer(), np.uint8)
            records = np.frombuffer(
                chunk["records"].as_buffer(), forest_top.record(is_training)
            )
            for tree, find_leaves in routers.items():
                row_indices = np.arange(len(records))
                if is_training:
                    weights = rngs.setdefault(
                        tree, np.random.default_rng([seed, tree, first_row_id])
                    ).poisson(1, len(records))
                    row_indices = np.flatnonzero(weights > 0)
                leaves = find_leaves(threshold_bins, row_indices)
                row_shards = shard_by_node.take(leaves)
                order = np.argsort(row_shards, kind="stable")
                shard_sizes = np.bincount(row_shards)
                sorted_records = records.take(row_indices.take(order))
                shards = np.flatnonzero(shard_sizes).astype(np.int32)
                sorted_records["leaf"] = leaves.take(order)
                if is_training:
                    sorted_records["weight"] = weights.take(row_indices.take(order))
                keys = {
                    "tree": np.full_like(shards, tree),
                    "shard": shards,
                    "first": np.full(len(shards), first_row_id),
                }
                yield pa.record_batch(
                    keys | {"block": _pack_records(sorted_records, shard_sizes[shards])}
                )

    return chunks_df.mapInArrow(
        route_to_shards, "tree int, shard int, first bigint, block binary"
    )


def _group_by_shard(df: DataFrame, rows: int) -> GroupedData:
    """Group a batch of `rows` rows by tree and shard. Task startup costs as much as a shard, so tasks get several."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / SHUFFLED_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *GROUP_KEYS).groupBy(*GROUP_KEYS)


def _pack_records(records: np.ndarray, block_sizes: np.ndarray) -> pa.Array:
    """Pack `records` into binary blocks with the given numbers of records."""
    offsets = (np.append(0, np.cumsum(block_sizes)) * records.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(block_sizes),
        [None, *map(pa.py_buffer, (offsets, records.view(np.uint8)))],
    )


def _unpack_records(blocks: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack a group's records in their original row order, so that sums don't depend on shuffle order."""
    return np.frombuffer(
        b"".join(blocks.sort_by("first")["block"].to_pylist()), record_dtype
    )
