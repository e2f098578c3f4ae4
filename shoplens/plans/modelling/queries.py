"""Modelling queries: sales prediction, feature ranking and model comparison. Sales are ln(1 + capped units sold)."""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import FLAG_COLUMNS, MEASURE_COLUMNS, ROW_ID, TARGET
from shoplens.execution import run_concurrently, create_local_df, repartition_if_needed
from shoplens.ml import elastic_net, metrics
from shoplens.ml.elastic_net import FoldMoments, Penalty
from shoplens.ml.metrics import ALL, HIGH, LOW, PREDICTED_COL, GROUND_TRUTH_COL
from shoplens.ml.permutation import compute_permutation_importances
from shoplens.ml.samples import TrainingSet, feature_array
from shoplens.ml.segments import (
    SegmentClassifier,
    SegmentedModel,
    train_segment_classifier,
)
from shoplens.ml.selection import build_importance_table
from shoplens.operators.clustered_search import find_approximate_neighbours
from shoplens.operators.filling import fill_zeros
from shoplens.operators.scaling import Standardizer, cap_and_log, log_transform
from shoplens.operators.splitting import assign_equal_splits
from shoplens.plans.inputs import (
    open_resumable_output,
    read_raw_products,
    read_typed_columns,
)
from shoplens.plans.modelling.experiment import (
    TRAINING_SPECS,
    NUM_SELECTED_FEATURES,
    Experiment,
)
from shoplens.plans.options import DEFAULT_OPTIONS, JobOptions
from shoplens.plans.preparation.stages import PreparationPipeline
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.tables import read_table

MODERATE_PENALTY = Penalty(alpha=0.01, l1_ratio=0.5)
NUM_SIMILAR_PRODUCTS = 5
# Options for predicting review count. Only products with reviews have a rating, so the rating would leak the target.
REVIEW_OPTIONS = JobOptions(
    target="review_count",
    leaking=("rating_average",),
    unscaled=FLAG_COLUMNS,
    seed=7,
    test_share=0.25,
    high_from=1.0,
    selected_features=8,
    random_settings=3,
    top_features=5,
)


def train_elastic_net(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Tune an elastic net sales model, prune its features, refit it and score the test set."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), ALL, "elastic_net"
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Tune a random forest sales model with cross-validation and score the test set."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), ALL, "random_forest"
    )


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Tune a gradient boosting sales model, refit it on the full training set and score the test set."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), ALL, "gradient_boosting"
    )


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the modelling job: train and compare elastic net, random forest and gradient boosting on the same split."""
    return _build_experiment(spark, data_dir, out_dir, options).compare_full_models()


def low_segment_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict low-segment sales with gradient-boosted trees that have a limited number of leaves."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), LOW, "boosting"
    )


def low_segment_support_vector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict low-segment sales with support vector regression on selected features."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), LOW, "support_vector"
    )


def low_segment_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict low-segment sales with k-nearest neighbours regression."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), LOW, "neighbours"
    )


def high_segment_elastic_net(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict high-segment sales with an elastic net refitted without its least important features."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), HIGH, "elastic_net"
    )


def high_segment_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict high-segment sales with a random forest, pruning weak features if the accuracy loss is small."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), HIGH, "forest"
    )


def high_segment_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict high-segment sales with gradient-boosted trees refitted without their least important features."""
    return _run_model(
        _build_experiment(spark, data_dir, out_dir, options), HIGH, "boosting"
    )


def train_segmented_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the segmented modelling job: train and compare three models each for the low and high segments."""
    return _build_experiment(spark, data_dir, out_dir, options).compare_segment_models()


def compare_feature_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rank features by importance in the elastic net, random forest, gradient boosting and `first_fit` models."""
    experiment = _build_experiment(spark, data_dir, out_dir, options)
    model_keys = [key for key in experiment.recipes if key[0] == ALL]
    if not experiment.run_all(model_keys):
        experiment.first_fit(ALL)

    def rank_features(model: str) -> DataFrame:
        importances = experiment.saved_importances(ALL, model)
        magnitudes = {
            feature: abs(importances.get(feature, 0.0))
            for feature in experiment.samples(ALL).features
        }
        return _build_importance_ranking(experiment, magnitudes).select(
            F.lit(model).alias("model"), "*"
        )

    rankings = map(rank_features, [*(name for _, name in model_keys), "first_fit"])
    return experiment.out.write("feature_rankings", reduce(DataFrame.union, rankings))


def segment_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Classify test rows into the low or high segment without using their actual sales."""
    experiment = _build_experiment(spark, data_dir, out_dir, options)
    folder = experiment.out.child("gate")
    classified_df = _fit_gate(experiment).transform(experiment.test)
    scored_df = classified_df.select(
        ROW_ID, experiment.actual.alias("actual"), "predicted_segment", "p_high"
    )
    scored_df = folder.write("predictions", scored_df)
    actual_segment = experiment.segment(F.col("actual"))
    accuracy = F.avg((actual_segment == F.col("predicted_segment")).cast("int"))
    folder.report("test_metrics", {"accuracy": scored_df.agg(accuracy).first()[0]})
    combined_df = experiment.with_train_rows(scored_df)
    return combined_df.select(
        ROW_ID,
        "split",
        actual_segment.alias("actual_segment"),
        "predicted_segment",
        "p_high",
    )


def gated_sales_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Predict sales for unseen products by routing each one to the elastic net of its predicted segment."""
    experiment = _build_experiment(spark, data_dir, out_dir, options)
    fit_tasks = [
        partial(experiment.fit, segment, TRAINING_SPECS[ALL, "elastic_net"])
        for segment in (LOW, HIGH)
    ]
    classifier, low_fit, high_fit = run_concurrently(
        spark, [partial(_fit_gate, experiment), *fit_tasks]
    )
    scored_df = SegmentedModel(classifier, low_fit.model, high_fit.model).transform(
        experiment.test
    )
    predictions = experiment.as_predictions(scored_df, ALL, "gated", "routed_to")
    return experiment.with_train_rows(
        _format_predictions(
            experiment.out.child("gated").write("predictions", predictions)
        )
    )


def forest_feature_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rank all features by random forest importance in the low segment and flag the top N (20 by default)."""
    experiment = _build_experiment(spark, data_dir, out_dir, options)
    is_selected = F.col("place") <= (options.selected_features or NUM_SELECTED_FEATURES)
    return _build_importance_ranking(
        experiment, experiment.importances(LOW)
    ).withColumn("selected", is_selected)


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the boosting learning curve with early stopping on validation error, and save the best model."""
    experiment = _build_experiment(spark, data_dir, out_dir, options)
    rows = []
    if curve := experiment.first_fit(ALL):
        curve.model.save(experiment.folder(ALL, "first_fit").child("model"))
        errors = zip(curve.train_rmse, curve.validation_rmse, strict=True)
        rows = [
            (boost_round, *rmse_pair, boost_round == curve.best)
            for boost_round, rmse_pair in enumerate(errors, 1)
        ]
    return create_local_df(
        spark,
        rows,
        "boost_round int, train_rmse double, validation_rmse double, is_best boolean",
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on the other nine measures with an elastic net and return the standardised coefficients."""
    fit = FoldMoments.of(
        TrainingSet.of(_load_measures(spark, data_dir), part=F.lit(0))
    ).fit(MODERATE_PENALTY)
    rows = [*fit.coefficients.items(), ("intercept", fit.intercept)]
    return create_local_df(spark, rows, "feature string, coefficient double")


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated MSE of each elastic net grid point, using five folds assigned in row ID order."""
    measures = _load_measures(spark, data_dir)
    samples = TrainingSet.of(
        measures, part=assign_equal_splits(measures, F.col(ROW_ID), elastic_net.FOLDS)
    )
    cv_errors = (
        FoldMoments.of(samples).cross_validate(elastic_net.FULL_GRID)
        if samples.size >= elastic_net.FOLDS
        else {}
    )
    best_penalty = min(cv_errors, key=cv_errors.get, default=None)
    rows = [
        (penalty.alpha, penalty.l1_ratio, mse, penalty == best_penalty)
        for penalty, mse in cv_errors.items()
    ]
    return create_local_df(
        spark, rows, "alpha double, l1_ratio double, cv_mse double, is_best boolean"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's permutation importance for the elastic net sales model, over all products."""
    samples = TrainingSet.of(_load_measures(spark, data_dir), part=F.lit(0))
    return compute_permutation_importances(
        FoldMoments.of(samples).fit(MODERATE_PENALTY).model, samples
    )


def approx_nearest_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find five approximate nearest neighbours per product on standardised non-target measures, and report recall."""
    feature_cols = [name for name in MEASURE_COLUMNS if name != TARGET]
    points = cap_and_log(
        read_typed_columns(spark, data_dir, ROW_ID, *feature_cols)
    ).fillna(0)
    points = (
        Standardizer.fit(points, feature_cols)
        .transform(points)
        .withColumn("vector", feature_array(feature_cols))
    )
    neighbours, search_stats = find_approximate_neighbours(
        repartition_if_needed(points), len(feature_cols), NUM_SIMILAR_PRODUCTS
    )
    OutputFolder.open(spark, out_dir).report("neighbour_search", asdict(search_stats))
    return neighbours


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the saved predictions of the global models on the log scale and in units sold."""
    predictions = read_table(spark, data_dir, "saved_predictions").where(
        F.col("segment") == ALL
    )
    return OutputFolder.open(spark, out_dir).write(
        "comparison", metrics.compare_on_both_scales(predictions)
    )


def compare_segment_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the saved predictions for the low and high segments, clipping negative predictions to 0."""
    predictions = read_table(spark, data_dir, "saved_predictions").where(
        F.col("segment").isin(LOW, HIGH)
    )
    return OutputFolder.open(spark, out_dir).write(
        "segment_comparison", metrics.compare_within_segments(predictions)
    )


def segmentation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved segment models with the global models on the same test products."""
    return metrics.compare_segment_and_global_models(
        read_table(spark, data_dir, "saved_predictions")
    )


def prediction_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin predicted vs. actual sales for each saved model into a 2D histogram that can be plotted at any data size."""
    return metrics.bin_predictions_vs_truth(
        read_table(spark, data_dir, "saved_predictions")
    )


def _build_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None, options: JobOptions
) -> Experiment:
    pipeline = PreparationPipeline.restartable(spark, data_dir, out_dir)
    aliases = read_table(spark, data_dir, "origin_aliases")
    train_df, test_df = pipeline.run(
        read_raw_products(spark, data_dir), aliases, options
    )
    return Experiment(train_df, test_df, pipeline.out, options)


def _fit_gate(experiment: Experiment) -> SegmentClassifier:
    return train_segment_classifier(
        experiment.samples(ALL), high_from=experiment.options.high_from
    )


def _build_importance_ranking(
    experiment: Experiment, importances: dict[str, float]
) -> DataFrame:
    """Call `build_importance_table` with stored flag column names mapped back to their original names."""
    flag_columns = PreparationPipeline(experiment.out).flag_columns()
    original_names = {
        column: name
        for columns in flag_columns.values()
        for column, name in columns.items()
    }
    renamed = {
        original_names.get(column, column): importance
        for column, importance in importances.items()
    }
    return build_importance_table(experiment.out.spark, renamed)


def _run_model(experiment: Experiment, segment: str, model: str) -> DataFrame:
    return experiment.with_train_rows(
        _format_predictions(experiment.run(segment, model)), segment
    )


def _format_predictions(predictions: DataFrame) -> DataFrame:
    column_mapping = {
        "sample_id": ROW_ID,
        GROUND_TRUTH_COL: "actual",
        PREDICTED_COL: "predicted",
    }
    return predictions.drop("segment", "model").withColumnsRenamed(column_mapping)


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap_and_log(
        fill_zeros(read_typed_columns(spark, data_dir, ROW_ID, *MEASURE_COLUMNS))
    )
