"""Test binned boosting on tables that span multiple tasks: Spark ML parity, determinism and fault tolerance."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from shoplens.ml import binned_boosting
from shoplens.ml.binned_boosting import BoostingConfig, fit_binned_boosting
from shoplens.ml.early_stopping import BoostedTrees, boost_with_early_stopping
from shoplens.ml.histograms import (
    build_bit_layout,
    compute_histograms,
    pack_bins,
    predict_tree,
)
from shoplens.ml.samples import NUM_SPLIT_BUCKETS, TrainingSet, is_held_out
from shoplens.ml.splits import BINS, compute_bin_edges
from shoplens.ml.trees import BoostingParams
from tests.support import create_indexed_df
from tests.test_deep_forests import brute_force_tree_predictions

NUM_ROWS = 18_000
# No feature has more distinct values than there are bins, so any sample of the rows gives the same bin edges.
FEATURE_CARDINALITIES = {
    "flag": 2,
    "wide": BINS,
    "constant": 1,
    "narrow": 5,
    "noise": 9,
    "other_flag": 2,
}
X = (
    np.random.default_rng(1)
    .integers(
        0, list(FEATURE_CARDINALITIES.values()), (NUM_ROWS, len(FEATURE_CARDINALITIES))
    )
    .astype(float)
)
Y = (
    10
    + np.sin(X[:, 1] / 4)
    + X[:, 0] * X[:, 3] / 3
    + np.random.default_rng(2).normal(0, 0.5, NUM_ROWS)
)


@pytest.fixture(scope="module")
def samples(spark) -> TrainingSet:
    df = create_indexed_df(
        spark, **dict(zip(FEATURE_CARDINALITIES, X.T, strict=True)), quantity_sold=Y
    ).localCheckpoint()
    return TrainingSet.of(df, part=F.col("row_id") % NUM_SPLIT_BUCKETS)


def mean_squared_error(model, df) -> float:
    return model.transform(df).selectExpr("avg(pow(prediction - label, 2))").first()[0]


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_tree_from_merged_histograms_matches_brute_force(depth):
    x = X[:400]
    y = Y[:400]
    edges = [compute_bin_edges(values) for values in X.T]
    layout = build_bit_layout(edges)
    tree = BoostingConfig(1, 0.1, depth, first_weight=1.0).tree(1, len(edges), seed=0)
    packed_bins = pack_bins(x, edges, layout)
    block_masks = [np.arange(400) % 2 == block_id for block_id in range(2)]
    while tree.wanted:
        tree.grow(
            sum(
                compute_histograms(
                    packed_bins, layout, tree.splits, tree.wanted, mask, y
                )
                for mask in block_masks
            ),
            1e-9,
        )
    predictions = predict_tree(packed_bins, layout, tree.splits, tree.values)
    assert len(packed_bins) == 2 and predictions == pytest.approx(
        brute_force_tree_predictions(x, y, depth, 1), rel=1e-10
    )
    assert tree.gains.sum() == pytest.approx(predictions.var() * 400)


def test_early_stopping_on_large_table_matches_spark_ml_without_calling_it(
    samples, monkeypatch, out
):
    params = BoostingParams(rounds=60, rate=0.8, depth=3)
    with monkeypatch.context() as patch:
        patch.setattr(
            GBTRegressor,
            "fit",
            lambda *_: pytest.fail("A large table was left to Spark ML."),
        )
        curve = boost_with_early_stopping(samples, params, patience=3)
    assert (
        curve.best
        == np.argmin(curve.validation_rmse) + 1
        == len(curve.validation_rmse) - 3
    )
    assert curve.train_rmse == sorted(curve.train_rmse, reverse=True)
    curve.model.save(out)
    saved_model_mse = mean_squared_error(
        BoostedTrees.load(out), samples.rows.where(is_held_out())
    )
    assert saved_model_mse == pytest.approx(min(curve.validation_rmse) ** 2)

    monkeypatch.setattr(binned_boosting, "ROWS_PER_TASK", NUM_ROWS)
    expected = boost_with_early_stopping(
        samples, replace(params, rounds=len(curve.train_rmse)), patience=60
    )
    assert isinstance(expected.model, BoostedTrees) and curve.best == expected.best
    assert curve.train_rmse == pytest.approx(expected.train_rmse, rel=1e-5)
    assert curve.validation_rmse == pytest.approx(expected.validation_rmse, rel=1e-5)
    assert curve.importances == pytest.approx(expected.importances, abs=1e-5)


def test_constant_labels_stop_early_without_splitting(samples):
    curve = boost_with_early_stopping(
        samples.mapped(lambda df: df.withColumn("label", F.lit(0.1))), patience=3
    )
    assert curve.validation_rmse == pytest.approx(
        [0] * 4
    ) and curve.importances == dict.fromkeys(FEATURE_CARDINALITIES, 0)


def test_same_seed_gives_same_trees_regardless_of_partitioning(
    samples, session_setting
):
    configs = [BoostingConfig(2, 0.5, 2, 1.0, row_share=0.6, feature_share=0.6)]
    (fit,) = fit_binned_boosting(samples, configs)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "777")
    assert fit_binned_boosting(
        samples.mapped(lambda df: df.repartition(5)), configs
    ) == [fit]
    assert fit_binned_boosting(replace(samples, seed=1), configs) != [fit]


def test_histograms_too_large_to_collect_are_merged_on_executors(samples, monkeypatch):
    monkeypatch.setattr(binned_boosting, "ROWS_PER_TASK", 500)
    configs = [BoostingConfig(2, 0.5, 2, 1.0)]
    (driver_merged_fit,) = fit_binned_boosting(samples, configs)
    monkeypatch.setattr(binned_boosting, "DIRECT_MERGE_BYTES", 0)
    assert fit_binned_boosting(samples, configs)[0].train_mse == pytest.approx(
        driver_merged_fit.train_mse
    )


def test_fit_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    samples, monkeypatch
):
    configs = [BoostingConfig(5, 0.5, 1, 1.0)]
    original_aggregate = binned_boosting._CachedBlocks.added_up
    checkpoint_paths = set()
    expected = fit_binned_boosting(samples, configs)

    def aggregate_and_unpersist(blocks, sums, size):
        total = original_aggregate(blocks, sums, size)
        blocks.current.unpersist(blocking=True)
        checkpoint_paths.add(blocks.checkpoint)
        return total

    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        binned_boosting._CachedBlocks, "added_up", aggregate_and_unpersist
    )
    assert fit_binned_boosting(samples, configs) == expected
    assert [
        Path(urlparse(path).path).exists() for path in checkpoint_paths - {None}
    ] == [False] * 3
