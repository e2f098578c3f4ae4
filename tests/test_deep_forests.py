"""Tests for deep forests whose lower levels are trained and stored on the executors."""

import tracemalloc
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from shoplens.ml import branches, trees
from shoplens.ml.segments import train_segment_classifier
from shoplens.ml.selection import rank_features
from shoplens.ml.splits import (
    BINS,
    LEAF,
    SplitParams,
    compute_bin_edges,
    predict_leaf_values,
    split_nodes,
)
from shoplens.ml.storage import load_model, save_model
from shoplens.ml.trees import ForestParams, TreeModel
from tests.test_models import (
    UNSEEN,
    X,
    Y,
    linear_sales,
    predict,
    r_squared,
    make_samples,
)


def brute_force_tree_predictions(
    bins: np.ndarray, y: np.ndarray, max_depth: int, min_rows: int
) -> np.ndarray:
    left_masks = [column <= edge for column in bins.T for edge in np.unique(column)]
    left_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_rows
    ]
    predictions = np.full(len(y), y.mean())
    if max_depth and left_masks:
        best_split = min(
            left_masks,
            key=lambda left: sum(y[mask].var() * mask.sum() for mask in (left, ~left)),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = brute_force_tree_predictions(
                bins[mask], y[mask], max_depth - 1, min_rows
            )
    return predictions


@pytest.mark.parametrize(("levels", "min_rows"), [(2, 1), (30, 1), (30, 7)])
def test_splits_and_gains_match_brute_force_search(levels, min_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, [2, 9, BINS], (300, 3)).astype(np.uint8)
    weights = rng.integers(1, 4, 300)
    y = 1000 + bins @ [3, 1, 0.1] + rng.normal(size=300)
    root_ids = np.arange(300) % 2
    features, node_values, gains = split_nodes(
        root_ids, bins, y, weights, SplitParams(levels, 3, min_rows), rng
    )
    predictions = predict_leaf_values(root_ids, bins, features, node_values)
    expected_gain = 0
    for indices in (
        np.repeat(np.arange(300), weights * (root_ids == root_id))
        for root_id in range(2)
    ):
        assert predictions[indices] == pytest.approx(
            brute_force_tree_predictions(bins[indices], y[indices], levels, min_rows),
            1e-12,
        )
        expected_gain += predictions[indices].var() * len(indices)
    assert gains.sum() == pytest.approx(expected_gain)


def test_node_with_constant_labels_is_not_split():
    bins = np.arange(30, dtype=np.uint8)[:, None]
    rng = np.random.default_rng(2)
    result = split_nodes(
        np.zeros(30, int),
        bins,
        np.full(30, 0.1),
        np.ones(30),
        SplitParams(9, 1, 1),
        rng,
    )
    assert [array.tolist() for array in result] == [[LEAF], [0.1], [0]]


def test_binary_features_allocate_no_memory_for_unused_bins():
    def measure_peak_bytes(max_bin: int) -> int:
        bins = (labels * max_bin).astype(np.uint8)[:, None]
        tracemalloc.start()
        features, node_values, _ = split_nodes(
            root_ids,
            bins,
            labels * 1.0,
            np.ones(len(root_ids)),
            SplitParams(1, 1, 1),
            rng,
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (
            predict_leaf_values(root_ids, bins, features, node_values) == labels
        ).all()
        return peak

    (root_ids, labels), rng = np.divmod(np.arange(20_000), 2), np.random.default_rng(3)
    assert measure_peak_bytes(1) < 0.75 * measure_peak_bytes(BINS - 1)


def test_frequent_value_occupies_a_single_bin():
    assert len(compute_bin_edges(np.append(np.zeros(900), np.arange(100)))) == BINS - 1
    assert (
        compute_bin_edges(np.array([0.0, 1, 1])),
        compute_bin_edges(np.ones(3)),
    ) == ([0.5], [])


def test_forest_importances_fit_only_top_levels_with_spark_ml(spark, monkeypatch):
    original_fit = trees.RandomForestRegressor.fit
    depths = []

    def fit_spy(estimator, vectors_df):
        model = original_fit(estimator, vectors_df)
        depths.extend(tree.depth for tree in model.trees)
        return model

    monkeypatch.setattr(trees.RandomForestRegressor, "fit", fit_spy)
    importances = trees.compute_forest_importances(
        make_samples(spark, Y), ForestParams(trees=4, features_per_split="all")
    )
    assert depths == [4] * 4 and importances["noise"] > 0


def test_forest_trained_in_multiple_shards_and_batches_matches_spark_ml(
    spark, monkeypatch, session_setting, out
):
    monkeypatch.setattr(branches, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(branches, "ROWS_PER_SHUFFLE", 10 * len(X))
    samples = make_samples(spark, Y)
    params = ForestParams(trees=20, features_per_split="all")
    vectors_df = trees.assemble_vectors(samples, rows_per_task=70)
    trained = trees.fit_trees(samples, params, vectors_df)
    reference_model = TreeModel(
        params.estimator(samples).setMaxDepth(params.depth).fit(vectors_df),
        samples.features,
    )
    assert trained.model.branches.table.count() >= 5 * params.trees
    assert trained.importances == pytest.approx(reference_model.importances(), abs=0.01)
    predictions = predict(spark, trained.model)
    assert (
        r_squared(linear_sales(UNSEEN), predictions)
        > r_squared(linear_sales(UNSEEN), predict(spark, reference_model)) - 0.005
    )

    save_model(trained.model, out)
    assert predict(spark, load_model(out)) == pytest.approx(predictions, abs=1e-12)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert predict(spark, params.fit(samples, vectors_df)) == pytest.approx(
        predictions, abs=1e-12
    )
    assert predict(
        spark, params.fit(replace(samples, seed=1), vectors_df)
    ) != pytest.approx(predictions)
    assert trained.model.transform(samples.rows.limit(0)).count() == 0


def test_segment_classifier_probabilities_use_subtrees_and_handle_duplicate_rows(spark):
    samples = make_samples(spark, Y)
    classifier = train_segment_classifier(samples, ForestParams(trees=10))
    scored_pdf = (
        classifier.transform(samples.rows.union(samples.rows)).toArrow().to_pandas()
    )
    assert classifier.forest.branches.table.count() == 10 and len(
        scored_pdf
    ) == 2 * len(Y)
    assert (
        scored_pdf["p_high"].between(0, 1).all()
        and (scored_pdf.groupby("row_id")["p_high"].std() < 1e-12).all()
    )
    assert ((scored_pdf["p_high"] > 0.5) == (scored_pdf["label"] >= 2)).mean() > 0.98


def test_grid_search_distinguishes_forests_that_differ_only_in_subtrees(spark):
    trained = trees.train_forest(
        make_samples(spark, Y),
        [ForestParams(trees=10, depth=4), ForestParams(trees=10, depth=20)],
    )
    assert (
        trained.choices["chosen"]["depth"] == 20
        and trained.model.fitted.getMaxDepth() == 4
    )


def test_deep_forest_on_feature_subset_preserves_feature_names_and_order(spark, out):
    samples = make_samples(spark, Y).using(["weak", "constant", "strong"])
    save_model(trees.fit_trees(samples, ForestParams(trees=10)).model, out)
    loaded_model = load_model(out)
    assert [len(edges) for edges in loaded_model.branches.crown.edges] == [
        BINS - 1,
        0,
        BINS - 1,
    ]
    assert rank_features(loaded_model.importances()) == ["strong", "weak", "constant"]
    assert r_squared(linear_sales(UNSEEN), predict(spark, loaded_model)) > 0.95


def test_vector_read_count_is_independent_of_tree_batch_count(spark, monkeypatch):
    samples = make_samples(spark, Y)
    params = ForestParams(trees=15)
    read_counter = spark.sparkContext.accumulator(0)
    vectors_df = trees.assemble_vectors(samples, params.rows_per_task)
    shallow_forest = params.estimator(samples).fit(vectors_df)
    counting_udf = F.udf(lambda vector: read_counter.add(1) or vector, VectorUDT())

    def grow_and_count_reads() -> tuple[int, np.ndarray]:
        reads_before = read_counter.value
        forest = branches.ShardedForest.grow(
            shallow_forest,
            vectors_df.withColumn("features", counting_udf("features")),
            SplitParams(9, 2, 1),
            1,
        )
        return read_counter.value - reads_before, forest.importances()

    single_batch_reads, importances = grow_and_count_reads()
    monkeypatch.setattr(branches, "ROWS_PER_SHUFFLE", len(X))
    assert grow_and_count_reads() == (
        single_batch_reads,
        pytest.approx(importances, abs=1e-12),
    )


def test_binned_rows_reach_same_leaves_as_spark_ml_including_at_thresholds(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(branches, "ROWS_PER_RUN", 50)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    model = trees.fit_trees(make_samples(spark, Y), ForestParams(trees=5)).model
    boundary_rows = UNSEEN.copy()
    for feature_index, thresholds in enumerate(model.branches.crown.thresholds):
        boundary_rows[: len(thresholds), feature_index] = thresholds
    top_levels_model = replace(
        model, branches=replace(model.branches, table=model.branches.table.limit(0))
    )
    expected = predict(spark, replace(model, branches=None), boundary_rows)
    assert predict(spark, top_levels_model, boundary_rows) == pytest.approx(
        expected, abs=1e-12
    )


def test_tree_batches_run_concurrently_and_cover_each_tree_once(spark):
    barrier = Barrier(2, timeout=30)

    def compute_batch(tree_ids: range):
        assert len(tree_ids) <= 5
        barrier.wait()
        return spark.range(tree_ids.start, tree_ids.stop)

    result_df = branches._compute_in_tree_batches(
        spark, compute_batch, trees=20, rows=branches.ROWS_PER_SHUFFLE // 5
    )
    assert [row.id for row in result_df.collect()] == list(range(20))


def test_predictions_are_returned_in_one_block_per_tree_and_partition(
    spark, monkeypatch
):
    original_apply = PandasCogroupedOps.applyInArrow
    block_dfs = []
    samples = make_samples(spark, Y)

    def apply_spy(*args):
        block_dfs.append(original_apply(*args))
        return block_dfs[-1]

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_spy)
    vectors_df = trees.assemble_vectors(samples, rows_per_task=70)
    scored = (
        ForestParams(trees=10)
        .fit(samples, vectors_df)
        .predictions(vectors_df)
        .toArrow()
    )
    assert sum(df.count() for df in block_dfs) == 10 * vectors_df.rdd.getNumPartitions()
    assert (
        len(scored) == len(Y)
        and r_squared(scored["label"].to_numpy(), scored["prediction"].to_numpy())
        > 0.98
    )
