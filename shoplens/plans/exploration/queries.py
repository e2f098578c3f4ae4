"""Exploration queries: cast crawl data to typed columns and profile the product table before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.columns import (
    CATEGORY,
    FLAG_COLUMNS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMNS,
    ROW_ID,
)
from shoplens.execution import materialize, repartition_if_needed
from shoplens.operators import profile
from shoplens.operators.coercion import count_coercion_losses, cast_product_columns
from shoplens.operators.dedupe import deduplicate_keep_first, find_duplicate_keys
from shoplens.operators.distributions import Distribution
from shoplens.plans.inputs import read_raw_products, read_typed_columns
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.schemas import PRODUCT_FIELDS
from shoplens.sources.tables import read_table

PRODUCT_COLUMNS = tuple(PRODUCT_FIELDS)


def percent_rates_to_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the shops' percentage strings to fractions, inferring the unit once per column."""
    return read_typed_columns(spark, data_dir, ROW_ID, *RATE_COLUMNS)


def column_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type, and non-null and null counts of each column in the typed product table."""
    return profile.column_counts(read_typed_columns(spark, data_dir, *PRODUCT_COLUMNS))


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts, quartiles and capping limits for the measures in a single pass using sketches."""
    return profile.profile_with_sketches(
        read_typed_columns(spark, data_dir, *MEASURE_COLUMNS, on_all_cores=True),
        MEASURE_COLUMNS,
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column and overall, flagging columns that are more than 25% missing."""
    return profile.summarize_missing_values(
        profile.column_counts(read_typed_columns(spark, data_dir, *PRODUCT_COLUMNS))
    )


def dedupe_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate products, keeping the first occurrence. The written table retains all columns."""
    deduplicated_df = deduplicate_keep_first(
        read_table(spark, data_dir, "raw_products"), "product_id"
    )
    saved_df = OutputFolder.open(spark, out_dir).write(
        "unique_products", deduplicated_df
    )
    return saved_df.select(
        ROW_ID,
        "product_id",
        "product_name",
        "product_url",
        "category_id",
        "store_id",
        "copies",
    )


def category_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of crawled rows and products across root categories."""
    return profile.summarize_categories(
        read_table(spark, data_dir, "raw_products"), CATEGORY, "product_id"
    )


def _load_distribution(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> Distribution:
    return Distribution.of_columns(
        read_typed_columns(spark, data_dir, *columns), columns
    )
