"""Test each trainer on synthetic data, against a reference implementation or by its accuracy on unseen rows."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from shoplens.ml import heap_budget, support_vector, trees
from shoplens.ml.early_stopping import BoostedTrees, boost_with_early_stopping
from shoplens.ml.elastic_net import FoldMoments, Penalty, train_elastic_net
from shoplens.ml.nearest import KnnParams, train_neighbours
from shoplens.ml.permutation import compute_permutation_importances
from shoplens.ml.samples import NUM_SPLIT_BUCKETS, TrainingSet, TrainingResult
from shoplens.ml.segments import train_segment_classifier
from shoplens.ml.selection import random_settings, select_top_features
from shoplens.ml.storage import load_model, save_model
from shoplens.ml.support_vector import (
    KERNELS,
    SVRParams,
    train_support_vector,
    tune_support_vector,
)
from shoplens.ml.trees import BoostingParams, ForestParams
from tests.support import create_indexed_df, collect_sorted

NUM_ROWS = 600
FEATURES = ["strong", "weak", "echo", "noise", "constant"]


def generate_features(seed: int) -> np.ndarray:
    strong, weak, jitter, noise = np.random.default_rng(seed).normal(size=(4, NUM_ROWS))
    return np.column_stack(
        [strong, 100 + 10 * weak, strong + jitter, noise, np.full(NUM_ROWS, 0.1)]
    )


def linear_sales(x: np.ndarray) -> np.ndarray:
    return 2 + 3 * x[:, 0] - 0.1 * (x[:, 1] - 100)


X = generate_features(8)
UNSEEN = generate_features(9)
Y = linear_sales(X) + np.random.default_rng(10).normal(0, 0.5, NUM_ROWS)
FEATURE_STDDEVS = np.where(np.ptp(X, axis=0) > 0, X.std(axis=0), np.inf)


def table(spark, x: np.ndarray, **extra_columns):
    return create_indexed_df(
        spark, **dict(zip(FEATURES, x.T, strict=True)), **extra_columns
    )


def make_samples(spark, y: np.ndarray) -> TrainingSet:
    return TrainingSet.of(
        table(spark, X, quantity_sold=y, review_to_sold_ratio=y),
        part=F.col("row_id") % NUM_SPLIT_BUCKETS,
    )


@pytest.fixture(scope="module")
def samples(spark) -> TrainingSet:
    return make_samples(spark, Y)


def predict(
    spark, model, x: np.ndarray = UNSEEN, column: str = "prediction"
) -> np.ndarray:
    return np.array(
        [
            value
            for _, value in collect_sorted(
                model.transform(table(spark, x)).select("row_id", column)
            )
        ]
    )


def r_squared(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    return 1 - np.mean((y_true - y_pred) ** 2) / y_true.var()


def coordinate_descent(
    x: np.ndarray, y: np.ndarray, penalty: Penalty
) -> tuple[float, np.ndarray]:
    centred = x - x.mean(axis=0)
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        for j, column in enumerate(centred.T):
            residual_cov = (
                column @ (y - centred @ weights + column * weights[j]) / len(y)
            )
            thresholded = np.sign(residual_cov) * max(
                abs(residual_cov) - penalty.alpha * penalty.l1_ratio, 0
            )
            weights[j] = thresholded / (
                column.var() + penalty.alpha * (1 - penalty.l1_ratio)
            )
    return y.mean() - x.mean(axis=0) @ weights, weights


def test_training_set_excludes_target_leakage_feature(samples):
    assert samples.features == FEATURES


@pytest.mark.parametrize(
    "penalty", [Penalty(0.0001, 0.1), Penalty(0.5, 0.99), Penalty(10, 0.5)]
)
def test_elastic_net_fit_and_cross_validation_match_coordinate_descent(
    spark, samples, penalty
):
    x_scaled = (X - X.mean(axis=0)) / FEATURE_STDDEVS
    moments = FoldMoments.of(samples)
    intercept, weights = coordinate_descent(x_scaled, Y, penalty)
    fit = moments.fit(penalty)
    assert list(fit.coefficients.values()) == pytest.approx(weights, abs=1e-9)
    assert predict(spark, fit.model, X) == pytest.approx(intercept + x_scaled @ weights)

    fold_mses = []
    for held_out in (np.arange(NUM_ROWS) % 5 == fold for fold in range(5)):
        intercept, weights = coordinate_descent(
            x_scaled[~held_out], Y[~held_out], penalty
        )
        fold_mses.append(
            np.mean((intercept + x_scaled[held_out] @ weights - Y[held_out]) ** 2)
        )
    assert moments.cross_validate([penalty])[penalty] == pytest.approx(
        np.mean(fold_mses)
    )


def test_elastic_net_selects_features_with_nonzero_coefficients(samples):
    result = train_elastic_net(samples, [Penalty(0.2, 0.99), Penalty(10, 0.5)])
    assert (result.choices["chosen"]["alpha"], result.choices["features"]) == (
        0.2,
        ["strong", "weak"],
    )


def make_wide_samples(spark, weights: list[float], noise_std: float) -> TrainingSet:
    """Build a training set whose label is a weighted sum of features f00, f01, ... plus Gaussian noise."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(len(weights), 300))
    columns = {f"f{i:02d}": values for i, values in enumerate(x)}
    df = create_indexed_df(
        spark, **columns, quantity_sold=weights @ x + rng.normal(0, noise_std, 300)
    )
    return TrainingSet.of(df, part=F.col("row_id") % NUM_SPLIT_BUCKETS)


def test_elastic_net_pruning_drops_bottom_quartile_of_features(spark):
    result = train_elastic_net(
        make_wide_samples(spark, list(range(16, 0, -1)), 0.1),
        [Penalty(0.001, 0.5)],
        True,
    )
    assert (
        set(result.choices["features"])
        == set(result.model.weights)
        == {f"f{i:02d}" for i in range(12)}
    )


@pytest.mark.parametrize(
    ("minor_weight", "noise", "features_used"), [(0.0, 1.0, 10), (0.1, 0.01, 20)]
)
def test_svr_drops_minor_features_only_if_cv_mse_improves(
    spark, minor_weight, noise, features_used
):
    wide_samples = make_wide_samples(spark, [1.0] * 10 + [minor_weight] * 10, noise)
    choices = train_support_vector(wide_samples, [SVRParams(1, 0.01, "linear")]).choices
    before = choices["cv_mse_before_refinement"]
    after = choices["cv_mse_after_refinement"]
    assert (
        len(choices["features"]) == features_used
        and before != after
        and choices["cv_mse"] == min(before, after)
    )


def test_svr_runs_more_iterations_with_tighter_tolerance(samples):
    param_grid = [SVRParams(10, 0.1, "radial")]
    loose, tight = (
        tune_support_vector(samples, param_grid, 30, tolerance).choices
        for tolerance in (0.1, 1e-4)
    )
    assert (
        loose["tried"][0]["passes"] < tight["tried"][0]["passes"]
        and tight["landmarks"] == 30
    )


@pytest.mark.parametrize(
    ("full", "pruned", "used"),
    [
        (0.5, 0.491, "pruned"),
        (0.5, 0.489, "full"),
        (-1, -1.01, "pruned"),
        (-1, -1.03, "full"),
    ],
)
def test_pruned_forest_is_selected_within_two_percent_of_full_r2(full, pruned, used):
    selected = trees.select_pruned_or_full(
        TrainingResult("full", {"cv_r2": full}),
        TrainingResult("pruned", {"cv_r2": pruned}),
    )
    assert selected.model == selected.choices["used"] == used


def test_pruned_tree_models_are_refitted_without_bottom_quintile_of_features(spark):
    wide_samples = make_wide_samples(spark, [0.0] * 4 + [1.0] * 16, 0.1)
    boosted = trees.train_pruned_boosting(
        wide_samples, [BoostingParams(rounds=3, rate=0.5, depth=6)]
    )
    assert boosted.model.fitted.numFeatures == len(boosted.choices["features"]) == 16
    forest = trees.train_pruned_forest(wide_samples, [ForestParams(trees=30, depth=4)])
    assert (
        forest.model.fitted.numFeatures
        == {"pruned": 16, "full": 20}[forest.choices["used"]]
    )
    assert forest.choices["full_cv_r2"] != forest.choices["pruned_cv_r2"]


def test_narrow_grids_are_subsets_with_varied_and_uncapped_depths():
    assert (
        set(trees.NARROW_FOREST_GRID) <= set(trees.PRUNED_FOREST_GRID)
        and len(trees.FOREST_GRID) == 48
    )
    assert [
        (params.depth, params.min_split_rows) for params in trees.NARROW_FOREST_GRID
    ] == [(10, 2), (20, 5)]
    assert set(trees.NARROW_BOOSTING_GRID) <= set(trees.PRUNED_BOOSTING_GRID)
    for seed in range(10):
        assert {
            params.depth
            for params in random_settings(trees.NARROW_BOOSTING_GRID, 2, seed, "depth")
        } == {3, 5}
    assert set(trees.NARROW_LEAF_LIMITED_GRID) <= set(trees.LEAF_LIMITED_GRID)
    assert all(
        params.fitted_depth == params.depth for params in trees.NARROW_LEAF_LIMITED_GRID
    )


def test_seeded_forest_is_deterministic_across_parallelism_and_partitioning(
    spark, samples, monkeypatch
):
    def fit_and_predict(cores: int, seed: int) -> list[float]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        repartitioned = replace(samples, seed=seed).mapped(
            lambda df: df.repartition(cores)
        )
        vectors_df = trees.assemble_vectors(repartitioned, rows_per_task=70)
        assert vectors_df.rdd.getNumPartitions() == 3
        return list(
            predict(
                spark,
                trees.fit_trees(
                    repartitioned, ForestParams(trees=5, depth=4), vectors_df
                ).model,
            )
        )

    assert (
        fit_and_predict(cores=2, seed=1)
        == fit_and_predict(cores=4, seed=1)
        != fit_and_predict(cores=4, seed=2)
    )


def test_batched_forest_importances_rank_informative_features_first(samples):
    importances = trees.compute_forest_importances(
        samples, ForestParams(trees=30, features_per_split="all")
    )
    assert sorted(importances, key=importances.get, reverse=True)[:2] == [
        "strong",
        "weak",
    ]
    assert importances["constant"] == 0 < importances["noise"] and sum(
        importances.values()
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("trainer", "setting"),
    [
        (train_elastic_net, Penalty(0.01, 0.5)),
        (trees.train_forest, ForestParams(trees=3, depth=3)),
        (trees.train_boosting, BoostingParams(rounds=2)),
        (tune_support_vector, SVRParams(1, 0.1, "radial")),
        (train_neighbours, KnnParams(3, True, 1)),
    ],
)
def test_save_load_round_trip_preserves_predictions(
    spark, samples, out, trainer, setting
):
    model = trainer(samples, [setting]).model
    save_model(model, out)
    assert predict(spark, load_model(out)) == pytest.approx(
        predict(spark, model), abs=1e-12
    )


def test_kernel_model_round_trip_preserves_predictions_exactly(spark, samples, out):
    model = tune_support_vector(samples, [SVRParams(1, 0.1, "radial")]).model
    save_model(model, out)
    assert list(predict(spark, load_model(out))) == list(predict(spark, model))


def test_feature_selection_falls_back_to_top_n():
    importances = {"a": -5.0, "b": 4.0, "c": 3.0, "d": 2.0, "e": 1.0}
    assert select_top_features(importances, 0.5, at_least=3, else_best=4) == [
        "a",
        "b",
        "c",
    ]
    assert select_top_features(importances, 0.5, at_least=4, else_best=4) == [
        "a",
        "b",
        "c",
        "d",
    ]


def brute_force_knn_predictions(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray, params: KnnParams
) -> np.ndarray:
    distances = np.linalg.norm(
        (queries[:, None] - x) / FEATURE_STDDEVS, ord=params.power, axis=2
    )
    nearest = np.argsort(distances, axis=1)[:, : params.k]
    weights = (
        1 / np.take_along_axis(distances, nearest, axis=1) if params.weighted else None
    )
    return np.average(y[nearest], axis=1, weights=weights)


def test_knn_regression_and_grid_search_match_brute_force(spark, samples):
    def compute_cv_mse(params: KnnParams) -> float:
        fold_masks = [np.arange(NUM_ROWS) % 3 == fold for fold in range(3)]
        return np.mean(
            [
                (
                    brute_force_knn_predictions(X[~mask], Y[~mask], X[mask], params)
                    - Y[mask]
                )
                ** 2
                for mask in fold_masks
            ]
        )

    param_grid = [
        KnnParams(k, weighted, power)
        for k in (3, 7)
        for weighted in (False, True)
        for power in (1, 2)
    ]
    result = train_neighbours(samples, param_grid)
    best_params = min(param_grid, key=compute_cv_mse)
    assert KnnParams(**result.choices["chosen"]) == best_params
    assert result.choices["cv_mse"] == pytest.approx(compute_cv_mse(best_params))
    assert predict(spark, result.model) == pytest.approx(
        brute_force_knn_predictions(X, Y, UNSEEN, best_params)
    )


def test_svr_selects_rbf_kernel_for_nonlinear_target(spark):
    param_grid = [SVRParams(10, 0.01, kernel) for kernel in KERNELS]
    result = train_support_vector(make_samples(spark, np.cos(2 * X[:, 0])), param_grid)
    assert result.choices["chosen"]["kernel"] == "radial"
    assert r_squared(np.cos(2 * UNSEEN[:, 0]), predict(spark, result.model)) > 0.9


def test_svr_tasks_send_one_triangle_of_normal_equations_per_kernel(
    samples, monkeypatch
):
    original_sum_over_rows = support_vector.sum_over_rows
    payload_sizes = []

    def spy_sum_over_rows(rows, columns, shape, term):
        payload_sizes.append(np.prod(shape))
        return original_sum_over_rows(rows, columns, shape, term)

    monkeypatch.setattr(support_vector, "sum_over_rows", spy_sum_over_rows)
    param_grid = [SVRParams(1, 0.1, "linear"), SVRParams(1, 0.1, "radial")]
    result = tune_support_vector(samples, param_grid, landmarks=20, tolerance=0.01)
    assert max(payload_sizes) == 4 * sum(
        1 + dim + dim * (dim + 1) // 2 for dim in (6, 21)
    )
    assert result.choices["cv_mse"] == pytest.approx(0.5**2, rel=0.15)


def test_svr_is_robust_to_label_outliers(spark):
    y_with_outliers = np.where(np.arange(NUM_ROWS) % 20 == 0, 100, Y)
    result = tune_support_vector(
        make_samples(spark, y_with_outliers), [SVRParams(1, 0.1, "linear")]
    )
    assert r_squared(linear_sales(UNSEEN), predict(spark, result.model)) > 0.99


def test_permutation_importance_of_spark_ml_pipeline_approximates_expected_value(
    samples,
):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES[:2], outputCol="features"),
            LinearRegression(),
        ]
    )
    actual = {
        row.feature: row
        for row in compute_permutation_importances(
            pipeline.fit(samples.rows), samples
        ).collect()
    }
    expected = {"strong": 2 * 3**2 * X[:, 0].var(), "weak": 2 * 0.1**2 * X[:, 1].var()}
    for name in FEATURES:
        assert actual[name].importance == pytest.approx(expected.get(name, 0), rel=0.1)
        assert (
            actual[name].is_kept
            == (actual[name].importance_std > 0)
            == (name in expected)
        )


def test_forest_grid_search_selects_deeper_trees(spark, samples):
    result = trees.train_forest(
        samples, [ForestParams(trees=10, depth=1), ForestParams(trees=10, depth=6)]
    )
    assert result.choices["chosen"]["depth"] == 6
    assert max(result.importances, key=result.importances.get) == "strong"
    assert r_squared(linear_sales(UNSEEN), predict(spark, result.model)) > 0.9


def test_boosting_grid_search_selects_better_learning_rate(spark, samples):
    param_grid = [
        BoostingParams(rounds=6, rate=rate, max_leaves=7) for rate in (0.01, 0.8)
    ]
    result = trees.train_leaf_limited_boosting(samples, param_grid)
    assert result.choices["chosen"]["rate"] == 0.8
    fitted = result.model.fitted
    reported = result.choices["chosen"]["fitted"]
    assert all(tree.numNodes <= 2 * 7 - 1 for tree in fitted.trees)
    assert reported == {
        "depth": max(tree.depth for tree in fitted.trees),
        "first_tree_weight": fitted.treeWeights[0],
    }
    assert r_squared(linear_sales(UNSEEN), predict(spark, result.model)) > 0.85


def test_boosting_fits_run_sequentially_when_cache_capacity_is_low(
    samples, monkeypatch
):
    param_grid = [BoostingParams(rounds=2, depth=2, row_share=0.8, feature_share=0.8)]
    baseline = trees.train_leaf_limited_boosting(samples, param_grid)
    original_fit = GBTRegressor.fit
    active_fits = []
    concurrency_counts = []

    def spy_fit(estimator, vectors_df):
        active_fits.append(estimator)
        time.sleep(1)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, vectors_df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    monkeypatch.setattr(heap_budget, "cache_capacity", lambda _: 200_000)
    sequential = trees.train_leaf_limited_boosting(samples, param_grid)
    assert concurrency_counts == [1, 1, 1, 1]
    assert (sequential.choices, sequential.importances) == (
        baseline.choices,
        baseline.importances,
    )


def test_early_stopping_respects_patience_and_keeps_best_model(spark, samples, out):
    curve = boost_with_early_stopping(
        samples, BoostingParams(rounds=100, rate=0.7, depth=6), patience=3
    )
    assert (
        curve.best
        == np.argmin(curve.validation_rmse) + 1
        == len(curve.validation_rmse) - 3
    )
    assert curve.train_rmse == sorted(curve.train_rmse, reverse=True)
    assert curve.train_rmse[0] > 0.3 * Y.std()
    assert sum(curve.importances.values()) == pytest.approx(1)

    curve.model.save(out)
    errors = predict(spark, BoostedTrees.load(out), X[::5]) - Y[::5]
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(min(curve.validation_rmse))


def test_early_stopped_trees_are_saved_in_batches(spark, samples, out):
    curve = boost_with_early_stopping(
        samples, BoostingParams(rounds=8, rate=0.1, depth=2), patience=4
    )
    curve.model.save(out)
    assert len(list(Path(out.root).glob("*/data"))) == 2
    loaded = BoostedTrees.load(out)
    assert len(loaded.trees) == curve.best == 8
    errors = predict(spark, loaded, X[::5]) - Y[::5]
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(curve.validation_rmse[-1])


def test_learning_rate_applies_to_every_tree_in_every_batch(spark):
    """The labels are far from 0 and explained by one split; there are more rows than Spark samples for thresholds."""
    df = spark.range(30_000).selectExpr(
        "id AS row_id", "id DIV 15 % 2 AS side", "1000 + 2 * side AS quantity_sold"
    )
    training_set = TrainingSet.of(df, part=F.col("row_id") % NUM_SPLIT_BUCKETS)
    curve = boost_with_early_stopping(
        training_set, BoostingParams(rounds=5, rate=0.1, depth=3), patience=2
    )
    assert curve.train_rmse == pytest.approx(
        [0.9**iteration for iteration in range(1, 6)]
    )
    assert curve.validation_rmse == pytest.approx(curve.train_rmse)
    assert (curve.best, curve.model.start, curve.importances) == (
        5,
        pytest.approx(1001),
        {"side": 1},
    )


def test_early_stopping_triggers_when_validation_rmse_never_improves(spark):
    training_set = TrainingSet.of(
        create_indexed_df(spark, x=[1, 2], quantity_sold=[0.3, 0.7]),
        part=F.col("row_id"),
    )
    curve = boost_with_early_stopping(training_set, patience=3)
    assert curve.validation_rmse == pytest.approx([0.4] * 4) and curve.importances == {
        "x": 0
    }


def test_segment_classifier_separates_low_and_high_sellers(spark, samples):
    segments = predict(
        spark,
        train_segment_classifier(samples, ForestParams(trees=10, depth=5)),
        column="predicted_segment",
    )
    assert np.mean((segments == "high") == (linear_sales(UNSEEN) >= 2)) > 0.9


@pytest.mark.parametrize(("sales", "p_high"), [(0.0, 0.0), (5.0, 1.0)])
def test_segment_classifier_trained_on_single_class_always_predicts_it(
    spark, sales, p_high
):
    classifier = train_segment_classifier(
        make_samples(spark, np.full(NUM_ROWS, sales)), ForestParams(trees=2)
    )
    assert set(predict(spark, classifier, column="p_high")) == {p_high}


def test_unlimited_depth_segment_classifier_keeps_spark_model_small(spark):
    sales = np.random.default_rng(12).integers(0, 2, NUM_ROWS) * 5.0
    classifier = train_segment_classifier(
        make_samples(spark, sales), ForestParams(trees=20)
    )
    assert classifier.forest.fitted.totalNumNodes <= 20 * 31
    # Only deep trees can memorise random labels.
    assert (
        np.mean(
            (predict(spark, classifier, X, "predicted_segment") == "high")
            == (sales > 0)
        )
        > 0.97
    )
