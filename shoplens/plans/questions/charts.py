"""Chart-ready series (sorted and labelled) for the results of questions 2, 3 and 5."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.columns import CATEGORY
from shoplens.execution import run_concurrently
from shoplens.functions.bins import format_bin_edge
from shoplens.functions.text import capitalise_first
from shoplens.plans.questions import prices, titles, visuals
from shoplens.sources.outputs import OutputFolder

VIDEO_LABELS = ["0", "1", "2+"]
# Number of leading entries to skip in each chart. The weak_price chart shows only the weakest correlations.
SKIPPED_ENTRIES = {
    "image_count": 0,
    "total_visuals": 0,
    "video_count": 0,
    "keywords": 0,
    "strong_price": 0,
    "weak_price": 7,
}


def build_chart_series(table: DataFrame, output: OutputFolder) -> DataFrame:
    """Return `label`, `value` and `is_shown` per `chart` and `place`, and write each chart's visible rows in order."""
    builders = [
        partial(build, table)
        for build in (_visual_bin_series, _keyword_series, _price_sensitivity_series)
    ]
    bins_df, keywords_df, categories_df = run_concurrently(table.sparkSession, builders)
    rank = F.row_number().over(
        Window.partitionBy("chart").orderBy(F.asc_nulls_last("order"), "label")
    )
    skip_count = F.coalesce(
        *(
            F.when(F.col("chart") == chart, count)
            for chart, count in SKIPPED_ENTRIES.items()
        )
    )
    entries_df = (
        bins_df.union(keywords_df)
        .union(categories_df)
        .toDF("chart", "order", "label", "value")
    )
    ranked_df = entries_df.select("chart", rank.alias("place"), "label", "value")
    series_df = output.write(
        "chart_series", ranked_df.withColumn("is_shown", F.col("place") > skip_count)
    )

    def get_visible_rows(chart: str) -> DataFrame:
        sorted_df = (
            series_df.where(F.col("chart") == chart)
            .select("place", "label", "value")
            .coalesce(1)
            .orderBy("place")
        )
        return sorted_df.offset(SKIPPED_ENTRIES[chart])

    output.child("charts").write_all(
        {chart: partial(get_visible_rows, chart) for chart in SKIPPED_ENTRIES}
    )
    return series_df


def _visual_bin_series(table: DataFrame) -> DataFrame:
    return visuals.sales_by_bins(table).select(
        "variable", F.col("bin").cast("double"), _bin_label(), "median"
    )


def _bin_label() -> Column:
    lower_edge = F.when(F.col("bin") == 0, "0").otherwise(
        format_bin_edge(F.col("bin_low"))
    )
    range_label = F.concat_ws("–", lower_edge, format_bin_edge(F.col("bin_high")))
    return F.when(
        F.col("variable") == "video_count", F.get(F.lit(VIDEO_LABELS), "bin")
    ).otherwise(range_label)


def _keyword_series(table: DataFrame) -> DataFrame:
    impact_df = titles.keyword_impact(table)
    return impact_df.select(
        F.lit("keywords"),
        0.0 - F.round("impact", 9),
        capitalise_first(F.col("keyword")),
        "impact",
    )


def _price_sensitivity_series(table: DataFrame) -> DataFrame:
    chart = F.when(F.abs("rho") >= prices.STRONG, "strong_price").otherwise(
        "weak_price"
    )
    return (
        prices.price_sensitivity(table)
        .dropna(subset="rho")
        .select(chart, "place", CATEGORY, "rho")
    )
