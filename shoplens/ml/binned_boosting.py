"""Histogram-based gradient boosting with squared-error loss, for tables too large for a single task.

Rows are binned once and cached with their residuals, as one block of arrays per partition. For each tree level, Spark
sums the per-block histograms, whose size is independent of the row count. Fits on the same data share these passes.
The passes are RDD actions, because planning a DataFrame query would take longer than the pass itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID
from shoplens.execution import broadcast_model, create_local_df, get_checkpoint_dir
from shoplens.ml.branches import BIN_SAMPLE_ROWS
from shoplens.ml.heap_budget import reserve_cache
from shoplens.ml.histograms import (
    ROOT,
    GrowingTree,
    Layout,
    Splits,
    build_bit_layout,
    compute_histograms,
    pack_bins,
    predict_tree,
)
from shoplens.ml.samples import (
    LABEL,
    NUM_SPLIT_BUCKETS,
    PREDICTION,
    TrainingSet,
    feature_array,
    fold_index,
)
from shoplens.ml.splits import BINS, NEGLIGIBLE_GAIN, compute_bin_edges
from shoplens.operators.array_sums import DIRECT_MERGE_BYTES
from shoplens.operators.neighbours import as_matrix
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder

ROWS_PER_TASK = 15_000
# Each node needs a boolean mask over its block's rows, which is only cheap while there are few nodes.
MAX_DEPTH = 10
ROUNDS_PER_CHECKPOINT = 10
# Errors below this fraction of the sum of squared labels are rounding noise, which boosting would keep fitting forever.
LABEL_ROUNDING_TOLERANCE = 1e-20
SCHEMA = "round int, splits map<int, array<int>>, values map<int, double>, gains array<double>"


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for one fit. The first tree is scaled by `first_weight` and the rest by the learning `rate`.

    If `folds` is set, fold `held_out` is used only for validation. Training stops early after `patience` consecutive
    rounds without a lower validation error. In feature importances, the first tree is weighted by `first_gain_weight`.
    """

    rounds: int
    rate: float
    depth: int
    first_weight: float
    row_share: float = 1.0
    feature_share: float = 1.0
    folds: int | None = None
    held_out: int = 0
    patience: float = math.inf
    first_gain_weight: float = 1.0

    @property
    def learns_part(self) -> list[bool]:
        """Whether each split bucket is used for training."""
        return [
            not self.folds or bucket % self.folds != self.held_out
            for bucket in range(NUM_SPLIT_BUCKETS)
        ]

    def tree(self, number: int, num_features: int, seed: int) -> GrowingTree:
        """Create the tree to grow in round `number`. Round 0 is a single leaf that holds the mean label."""
        weight = {0: 1.0, 1: self.first_weight}.get(number, self.rate)
        num_candidates = math.ceil(self.feature_share * num_features)
        rng = np.random.default_rng([seed, number])
        return GrowingTree(
            self.depth if number else 0,
            weight,
            num_candidates,
            rng,
            np.zeros(num_features),
        )


@dataclass(frozen=True)
class BinnedTrees:
    """A boosted ensemble: bin `edges` per feature, and splits, node values and feature gains per round, from round 0."""

    features: list[str]
    edges: list[list[float]]
    trees: list[tuple[Splits, dict[int, float], list[float]]]

    @property
    def start(self) -> float:
        """The base prediction (the mean label) that later rounds add to."""
        return self.trees[0][1][ROOT]

    def as_of(self, rounds: int) -> BinnedTrees:
        """Return the model truncated to the given number of boosting rounds."""
        return replace(self, trees=self.trees[: rounds + 1])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        edges = self.edges
        layout = build_bit_layout(self.edges)
        get_trees = broadcast_model(self.trees)

        def predict(vectors: pa.Array) -> pa.Array:
            codes = pack_bins(as_matrix(vectors, len(edges)), edges, layout)
            return pa.array(
                sum(
                    predict_tree(codes, layout, splits, values)
                    for splits, values, _ in get_trees()
                )
            )

        return df.withColumn(
            PREDICTION, F.arrow_udf(predict, "double")(feature_array(self.features))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        gains = np.sum([tree_gains for _, _, tree_gains in self.trees], axis=0)
        return dict(
            zip(self.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to `folder`."""
        folder.write(
            "rounds",
            create_local_df(
                folder.spark, [(i, *tree) for i, tree in enumerate(self.trees)], SCHEMA
            ),
        )
        folder.report("ensemble", {"features": self.features, "edges": self.edges})

    @classmethod
    def load(cls, folder: OutputFolder) -> BinnedTrees:
        """Load the model from `folder`."""
        rounds = sorted(folder.read("rounds").collect())
        return cls(**folder.read_report("ensemble"), trees=[row[1:] for row in rounds])


@dataclass
class BoostingResult:
    """The model for one config, its MSE after each round from round 1, and the earliest `best` validation round."""

    rule: BoostingConfig
    model: BinnedTrees
    train_mse: list[float] = field(default_factory=list)
    validation_mse: list[float] = field(default_factory=list)
    best: int = 1

    @property
    def is_finished(self) -> bool:
        """Whether the fit has reached its round limit or stopped early."""
        return len(self.train_mse) >= min(
            self.rule.rounds, self.best + self.rule.patience
        )

    def record(self, train_mse: float, validation_mse: float) -> None:
        """Record the latest round's errors and update the best round."""
        self.train_mse.append(train_mse)
        self.validation_mse.append(validation_mse)
        if validation_mse < self.validation_mse[self.best - 1]:
            self.best = len(self.validation_mse)


def should_use_binned_boosting(samples: TrainingSet, depth: int) -> bool:
    """Return whether to prefer binned boosting to Spark ML, which has no Python startup cost but is slower per row."""
    return (
        samples.size > ROWS_PER_TASK and depth <= MAX_DEPTH and bool(samples.features)
    )


def fit_binned_boosting(
    samples: TrainingSet, rules: Sequence[BoostingConfig]
) -> list[BoostingResult]:
    """Fit one model per config in `rules`, using at most one shared pass over the data per tree level per round."""
    spark = samples.rows.sparkSession
    seed = samples.seed % 2**64
    edges = _compute_feature_edges(samples, rules)
    layout = build_bit_layout(edges)
    results = [
        BoostingResult(config, BinnedTrees(samples.features, edges, []))
        for config in rules
    ]
    # The old and new blocks are both cached while the residuals are updated.
    cached_bytes = 2 * samples.size * (max(layout)[0] + 1 + 9 * len(rules))

    with reserve_cache(spark, cached_bytes), closing(
        _CachedBlocks(spark, _build_binned_blocks(samples, edges, rules))
    ) as blocks:
        round_idx, label_sum_squares = 0, {}
        while unfinished := [
            i for i, result in enumerate(results) if not result.is_finished
        ]:
            trees, min_gains = {
                i: rules[i].tree(round_idx, len(edges), seed) for i in unfinished
            }, {}
            while requests := {
                i: (tree.splits, tree.wanted, rules[i].row_share)
                for i, tree in trees.items()
                if tree.wanted
            }:
                histogram_bytes = (
                    sum(len(tree.wanted) for tree in trees.values())
                    * len(edges)
                    * BINS
                    * 16
                )
                totals = blocks.added_up(
                    partial(
                        _compute_level_histograms, layout, requests, [seed, round_idx]
                    ),
                    histogram_bytes,
                )
                for i in requests:
                    # The root-level pass also evaluates the previous round, which may turn out to be the last.
                    if (i, "errors") in totals:
                        sse, row_counts = totals[i, "errors"]
                        noise_floor = (
                            LABEL_ROUNDING_TOLERANCE
                            * label_sum_squares.setdefault(i, sse[0])
                        )
                        min_gains[i] = max(NEGLIGIBLE_GAIN * sse[0], noise_floor)
                        if round_idx > 1:
                            results[i].record(
                                *(sse / np.maximum(row_counts, 1)).tolist()
                            )
                    if results[i].is_finished:
                        del trees[i]
                    else:
                        trees[i].grow(totals[i, "histograms"], min_gains[i])
            for i, tree in trees.items():
                gains = tree.gains * (
                    rules[i].first_gain_weight if round_idx == 1 else 1
                )
                results[i].model.trees.append(
                    (tree.splits, tree.values, gains.tolist())
                )
            if trees:
                blocks.change(
                    partial(
                        _update_residuals,
                        layout,
                        {i: (tree.splits, tree.values) for i, tree in trees.items()},
                    )
                )
            round_idx += 1
    return results


class _CachedBlocks:
    """A cached RDD of blocks, updated every round. Checkpoints truncate its lineage, and only the latest is kept."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        get_checkpoint_dir(spark)
        self.spark = spark
        self.current = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.changes = 0
        self.former: RDD | None = None
        self.checkpoint: str | None = None

    def change(self, update_fn: Callable[[dict], dict]) -> None:
        """Lazily apply `update_fn` to each block; it runs during the next pass."""
        self.former, self.current = self.current, self.current.map(update_fn).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if self.changes % ROUNDS_PER_CHECKPOINT == 0:
            self.current.checkpoint()
        self.changes += 1

    def added_up(self, sums: Callable[[dict], dict], size: int) -> dict:
        """Aggregate the per-block `sums` of `size` bytes each, reducing on the executors if too large to collect."""
        partials = self.current.map(sums)
        fits_on_driver = partials.getNumPartitions() * size <= DIRECT_MERGE_BYTES
        total = (
            reduce(_merge_sums, partials.collect())
            if fits_on_driver
            else partials.treeReduce(_merge_sums, depth=3)
        )
        if self.former:
            self.former.unpersist()
            self.former = None
            if checkpoint_path := self.current.getCheckpointFile():
                self._keep_checkpoint(checkpoint_path)
        return total

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoint."""
        for blocks in filter(None, (self.former, self.current)):
            blocks.unpersist()
        self._keep_checkpoint(None)

    def _keep_checkpoint(self, checkpoint_path: str | None) -> None:
        if self.checkpoint:
            files.remove_folder(self.spark, self.checkpoint)
        self.checkpoint = checkpoint_path


def _compute_feature_edges(
    samples: TrainingSet, rules: Sequence[BoostingConfig]
) -> list[list[float]]:
    """Compute each feature's bin edges from a random sample of training rows that is independent of partitioning."""
    train_buckets = [
        bucket
        for bucket in range(NUM_SPLIT_BUCKETS)
        if any(config.learns_part[bucket] for config in rules)
    ]
    train_df = samples.rows.where(
        fold_index(NUM_SPLIT_BUCKETS).isin(train_buckets)
    ).select(ROW_ID, feature_array(samples.features).alias("vector"))
    row_hash = F.xxhash64(F.lit(samples.seed), ROW_ID, "vector")
    sample_df = (
        train_df.where(F.pmod(row_hash, samples.size) < 2 * BIN_SAMPLE_ROWS)
        .orderBy(row_hash)
        .limit(BIN_SAMPLE_ROWS)
    )
    return [
        compute_bin_edges(values)
        for values in as_matrix(sample_df.toArrow()["vector"], len(samples.features)).T
    ]


def _build_binned_blocks(
    samples: TrainingSet, edges: list[list[float]], rules: Sequence[BoostingConfig]
) -> RDD:
    """Build one block per partition: its `number`, bin `codes`, and per-config `residuals` and training mask (`learns`)."""
    layout = build_bit_layout(edges)
    bucket_masks = np.array([config.learns_part for config in rules])
    columns = (
        fold_index(NUM_SPLIT_BUCKETS).cast("int").alias("part"),
        LABEL,
        feature_array(samples.features).alias("vector"),
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = pack_bins(as_matrix(batch["vector"], len(edges)), edges, layout)
            arrays = {
                "codes": codes.T,
                "parts": batch["part"].to_numpy(),
                "labels": batch[LABEL].to_numpy(),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def build_block(number: int, chunks: Iterator[Row]) -> Iterator[dict]:
        if buffers := [b"".join(column) for column in zip(*chunks, strict=True)]:
            codes, buckets, labels = map(
                np.frombuffer, buffers, (np.uint8, np.int32, np.float64)
            )
            yield {
                "number": number,
                "codes": codes.reshape(len(labels), -1).T.copy(),
                "learns": bucket_masks.take(buckets, axis=1),
                "residuals": dict.fromkeys(range(len(bucket_masks)), labels),
            }

    df = samples.laid_out(ROWS_PER_TASK).select(*columns)
    return df.mapInArrow(
        pack_batches, "codes binary, parts binary, labels binary"
    ).rdd.mapPartitionsWithIndex(build_block)


def _compute_level_histograms(
    layout: Layout, asked: dict[int, tuple], seeds: list[int], block: dict
) -> dict:
    """Compute a block's histograms for each fit in `asked`, plus training and validation errors at the root level."""
    sums, random_values = {}, None
    if any(subsample_rate < 1 for _, _, subsample_rate in asked.values()):
        random_values = np.random.default_rng([*seeds, block["number"], 1]).random(
            block["codes"].shape[1], np.float32
        )
    for i, (splits, requested_nodes, subsample_rate) in asked.items():
        train_mask, residuals = block["learns"][i], block["residuals"][i]
        sample_mask = (
            train_mask & (random_values < subsample_rate)
            if subsample_rate < 1
            else train_mask
        )
        sums[i, "histograms"] = compute_histograms(
            block["codes"], layout, splits, requested_nodes, sample_mask, residuals
        )
        if not splits:
            residual_subsets = [
                residuals.compress(mask) for mask in (train_mask, ~train_mask)
            ]
            sums[i, "errors"] = np.array(
                [[np.square(subset).sum(), len(subset)] for subset in residual_subsets]
            ).T
    return sums


def _update_residuals(layout: Layout, trees: dict[int, tuple], block: dict) -> dict:
    """Return the block with the predictions of each fit's new tree subtracted from its residuals."""
    predictions = {
        i: predict_tree(block["codes"], layout, *tree) for i, tree in trees.items()
    }
    return block | {
        "residuals": {
            i: block["residuals"][i] - prediction
            for i, prediction in predictions.items()
        }
    }


def _merge_sums(left: dict, right: dict) -> dict:
    return {key: value + right[key] for key, value in left.items()}
