"""Evaluation metrics for saved predictions, computed for any number of models in one pass.

A predictions table has `sample_id`, `segment`, `model`, and the ground truth and prediction as ln(1 + units).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import clip_lower, finite
from shoplens.operators.distributions import bin_scatter_points

GROUND_TRUTH_COL = "quantity_sold_ground_truth"
PREDICTED_COL = "quantity_sold_predicted"
ALL, LOW, HIGH = "all", "low", "high"
# Squared errors within this tolerance of each other count as a tie.
TIE_TOLERANCE = 1e-9


def error_metrics(truth: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for `rmse`, `mae` and `r2`. Each is null if it is undefined or overflows."""
    error = predicted - truth
    mse = F.avg(error * error)
    variance = F.when(F.min(truth) < F.max(truth), finite(F.var_pop(truth)))
    metrics = {
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": 1 - F.try_divide(mse, variance),
    }
    return {name: finite(metric) for name, metric in metrics.items()}


def compare_on_both_scales(
    predictions_df: DataFrame, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """Return per-model valid (`n`) and `skipped` row counts, log-scale metrics, and `_real` metrics in units sold."""
    truth = F.col("truth")
    predicted = F.col("predicted")
    metrics = error_metrics(truth, predicted)
    metrics |= {
        f"{name}_real": metric
        for name, metric in error_metrics(F.expm1(truth), F.expm1(predicted)).items()
    }
    return (
        _usable(predictions_df, keys)
        .groupBy(*keys)
        .agg(
            F.count(truth).alias("n"),
            F.count_if(truth.isNull()).alias("skipped"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )


def compare_within_segments(predictions_df: DataFrame) -> DataFrame:
    """Return metrics and axis limits per segment and model. Negative predictions are set to 0 and counted in `clipped`."""
    truth = F.col("truth")
    predicted = clip_lower(F.col("predicted"), 0.0)
    metrics = error_metrics(truth, predicted)
    return (
        _usable(predictions_df, ["segment", "model"])
        .groupBy("segment", "model")
        .agg(
            F.count(truth).alias("n"),
            F.count_if(F.col("predicted") < 0).alias("clipped"),
            *[metrics[name].alias(name) for name in ("mae", "rmse", "r2")],
            F.min(F.least(truth, predicted)).alias("axis_min"),
            F.max(F.greatest(truth, predicted)).alias("axis_max"),
        )
    )


def compare_segment_and_global_models(predictions_df: DataFrame) -> DataFrame:
    """Compare each segment model with each global model on the samples that both scored.

    Negative predictions are clipped to 0, and a duplicate sample counts once, with its mean squared error. `wins` and
    `losses` count the samples on which the segment model has the lower and the higher error, respectively.
    """
    valid_df = _usable(predictions_df, ["segment", "model", "sample_id"]).dropna(
        subset="truth"
    )
    residual = F.col("truth") - clip_lower(F.col("predicted"), 0.0)
    errors_df = valid_df.groupBy("sample_id", "segment", "model").agg(
        F.avg(residual * residual).alias("error")
    )
    # Each sample has one error per model, so collect and explode to pair models; a self-join would scan the table twice.
    model_error = F.struct("segment", "model", "error")
    segment = F.col("segment")
    side_filters = {"own": segment.isin(LOW, HIGH), "full": segment == ALL}
    error_lists = [
        F.collect_list(F.when(condition, model_error)).alias(side)
        for side, condition in side_filters.items()
    ]
    pairs_df = errors_df.groupBy("sample_id").agg(*error_lists)
    for side in side_filters:
        pairs_df = pairs_df.withColumn(side, F.explode(side))
    segment_error = F.col("own.error")
    global_error = F.col("full.error")
    segment_rmse, global_rmse = (
        finite(F.sqrt(F.avg(error))) for error in (segment_error, global_error)
    )
    group_cols = (
        F.col("own.segment"),
        F.col("own.model").alias("segment_model"),
        F.col("full.model").alias("full_model"),
    )
    return pairs_df.groupBy(*group_cols).agg(
        F.count("*").alias("samples"),
        segment_rmse.alias("rmse_segment"),
        global_rmse.alias("rmse_full"),
        (global_rmse - segment_rmse).alias("gain"),
        F.count_if(
            (segment_error < global_error)
            & (global_error - segment_error > TIE_TOLERANCE)
        ).alias("wins"),
        F.count_if(
            (segment_error > global_error)
            & (segment_error - global_error > TIE_TOLERANCE)
        ).alias("losses"),
    )


def bin_predictions_vs_truth(predictions_df: DataFrame) -> DataFrame:
    """Return a 2D histogram of prediction against ground truth per segment and model, on a square grid with equal axes."""
    keys = ["segment", "model"]
    plotted_prediction = F.when(F.col("segment") == ALL, F.col("predicted")).otherwise(
        clip_lower(F.col("predicted"), 0.0)
    )
    points_df = _usable(predictions_df, keys).withColumn(
        "predicted", plotted_prediction
    )
    return bin_scatter_points(
        points_df, keys, ("truth", "predicted"), equal_axes=True
    ).selectExpr(
        *keys,
        "truth_cell",
        "predicted_cell",
        "n",
        "truth_min AS axis_min",
        "truth_max AS axis_max",
    )


def _usable(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select `keys`, `truth` and `predicted`, setting both values to null unless both are finite."""
    truth = F.col(GROUND_TRUTH_COL)
    predicted = F.col(PREDICTED_COL)
    both_finite = finite(truth).isNotNull() & finite(predicted).isNotNull()
    return predictions_df.select(
        *keys,
        F.when(both_finite, truth).alias("truth"),
        F.when(both_finite, predicted).alias("predicted"),
    )
