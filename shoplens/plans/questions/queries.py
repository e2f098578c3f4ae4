"""Entry points for the research questions: individual result tables and the job that answers all seven."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.columns import CATEGORY, ROW_ID, SHOP_METRICS, TARGET
from shoplens.plans.inputs import read_typed_columns
from shoplens.plans.questions import answers, charts
from shoplens.plans.questions.table import build_analysis_table
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.tables import read_table


def answer_research_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the analysis job: write the result tables for all seven questions and return their headline results."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_products", "origin_aliases", "category_groups")
    ]
    return answers.run_analysis(*tables, OutputFolder.open(spark, out_dir))


def research_chart_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build chart series for questions 2, 3 and 5: visual bins, keywords by impact, categories by price sensitivity."""
    columns = (
        CATEGORY,
        "product_name",
        "price",
        "rating_average",
        "image_count",
        "video_count",
        TARGET,
    )
    analysis_df = build_analysis_table(read_typed_columns(spark, data_dir, *columns))
    return charts.build_chart_series(analysis_df, OutputFolder.open(spark, out_dir))


def price_sensitivity_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Question 3: rank root categories by the strength of their price-sales correlation, with a trend line for each."""
    analysis_df = _table(spark, data_dir, CATEGORY, "price", TARGET)
    return answers.price_sensitivity(analysis_df, OutputFolder.open(spark, out_dir))


def official_store_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Question 4: compare median units sold in official and non-official stores for each category group."""
    analysis_df = _table(spark, data_dir, CATEGORY, "is_official", TARGET)
    groups_df = read_table(spark, data_dir, "category_groups")
    return answers.official_effect(
        analysis_df, groups_df, OutputFolder.open(spark, out_dir)
    )


def _table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_analysis_table(
        read_typed_columns(
            spark, data_dir, *columns, on_all_cores="product_name" in columns
        )
    )
