"""Streaming jobs on crawled product rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import CATEGORY, FLAG_COLUMNS, MEASURE_COLUMNS, ROW_ID, TARGET
from shoplens.execution import create_local_df
from shoplens.functions.numbers import finite
from shoplens.ml.elastic_net import LinearModel, FoldMoments, Penalty
from shoplens.ml.samples import PREDICTION, TrainingSet
from shoplens.operators.coercion import nullify_non_finite
from shoplens.operators.features import with_row_features
from shoplens.operators.filling import fill_zeros
from shoplens.operators.scaling import Winsorizer, log_transform
from shoplens.plans.inputs import LATEST_CRAWL_START, is_crawled_since
from shoplens.sources.outputs import OutputFolder
from shoplens.streaming.sinks import append_stream, upsert_aggregates

LIGHT_PENALTY = Penalty(alpha=0.001, l1_ratio=0.5)


def track_category_statistics(products: DataFrame, output: OutputFolder) -> DataFrame:
    """Maintain price, discount and sales statistics per root category and day. State holds one row per group."""
    daily_stats_df = (
        nullify_non_finite(products)
        .groupBy(CATEGORY, F.col("crawled_at").cast("date").alias("crawl_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("price").isNull()).alias("missing_price"),
            F.count_if(F.col("discount_rate") > 0).alias("discounted"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg(F.zeroifnull(TARGET)).alias("mean_sold"),
        )
    )
    return upsert_aggregates(
        daily_stats_df, [CATEGORY, "crawl_date"], output, "category_statistics"
    )


@dataclass(frozen=True)
class SalesScorer:
    """A fitted winsorizer and a linear model of log sales. Scoring is a projection, so it suits batch and streaming."""

    caps: Winsorizer
    model: LinearModel

    @classmethod
    def fit(cls, raw_df: DataFrame) -> SalesScorer:
        """Fit on raw product rows. No feature is derived from the target (units sold)."""
        winsorizer = Winsorizer.fit(_clean_numeric_columns(raw_df))
        training_set = TrainingSet.of(
            _build_model_inputs(raw_df, winsorizer), part=F.lit(0)
        )
        return cls(winsorizer, FoldMoments.of(training_set).fit(LIGHT_PENALTY).model)

    @classmethod
    def load(cls, output: OutputFolder) -> SalesScorer:
        """Load the scorer saved in `output`."""
        params = output.read_report("sales_scorer")
        return cls(Winsorizer(**params["caps"]), LinearModel(**params["model"]))

    def save(self, output: OutputFolder) -> None:
        """Save the scorer to `output`."""
        output.report("sales_scorer", asdict(self))

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Return `row_id`, `actual` and a finite, non-negative `predicted` for each row."""
        scored_df = self.model.transform(_build_model_inputs(raw_df, self.caps))
        predicted = F.greatest(finite(F.col(PREDICTION)), F.lit(0.0))
        return scored_df.select(
            ROW_ID, F.col(TARGET).alias("actual"), predicted.alias("predicted")
        )


def score_new_products(
    static_df: DataFrame,
    stream_df: DataFrame,
    output: OutputFolder,
    new_from: str = LATEST_CRAWL_START,
) -> DataFrame:
    """Append a sales prediction for every row of `stream_df` crawled at or after `new_from`.

    The first run fits the scorer on the rows of `static_df` crawled before that time; later runs load it. If there
    are no training rows yet, nothing is scored or checkpointed, so pending rows are processed by a later run.
    """
    is_new = is_crawled_since(new_from)
    if not output.has_report("sales_scorer"):
        train_df = static_df.where(~is_new)
        if train_df.isEmpty():
            return create_local_df(
                output.spark, [], f"{ROW_ID} bigint, actual double, predicted double"
            )
        SalesScorer.fit(train_df).save(output)
    return append_stream(
        SalesScorer.load(output).score(stream_df.where(is_new)),
        output,
        "scored_products",
    )


def _clean_numeric_columns(raw_df: DataFrame) -> DataFrame:
    return fill_zeros(
        nullify_non_finite(
            raw_df.selectExpr(ROW_ID, *MEASURE_COLUMNS, *FLAG_COLUMNS),
            as_double=MEASURE_COLUMNS + FLAG_COLUMNS,
        )
    )


def _build_model_inputs(raw_df: DataFrame, winsorizer: Winsorizer) -> DataFrame:
    scaled_df = log_transform(winsorizer.transform(_clean_numeric_columns(raw_df)))
    # The model treats null as 0, so add an indicator to distinguish a missing review count from zero reviews.
    scaled_df = scaled_df.withColumn(
        "reviews_unknown", F.col("review_count").isNull().cast("int")
    )
    return with_row_features(
        scaled_df, ["reputation_score", "discount_amount", "has_video"]
    )
