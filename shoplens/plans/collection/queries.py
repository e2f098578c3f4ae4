"""Collection queries: convert landed responses to product rows and maintain the persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, TARGET
from shoplens.execution import repartition_if_needed
from shoplens.operators.dedupe import top_n_per_key, get_latest_rows
from shoplens.plans.collection.dimensions import (
    OBSERVATION_COLUMNS,
    ProductCatalog,
    StoreDimension,
)
from shoplens.plans.inputs import read_raw_products, read_typed_columns
from shoplens.sources.csv_files import read_csv
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.responses import read_responses
from shoplens.sources.tables import read_table


def upsert_store_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily batches of shop and performance responses and return the current row for each store."""
    store_dim = StoreDimension(OutputFolder.open(spark, out_dir))
    store_dim.load_by_day(
        *(
            read_responses(spark, data_dir, name)
            for name in ("shop_responses", "shop_performance")
        )
    )
    return store_dim.read()


def refresh_product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the new crawl's product details into the catalog built from earlier crawls and return the result."""
    catalog = ProductCatalog(OutputFolder.open(spark, out_dir))
    catalog.add_crawls(read_typed_columns(spark, data_dir, *OBSERVATION_COLUMNS))
    catalog.merge_details(read_responses(spark, data_dir, "product_details"))
    return catalog.read()


def export_products_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product table as quoted CSV files and return the data read back from them."""
    products_df = read_raw_products(spark, data_dir)
    out = OutputFolder.open(spark, out_dir)
    out.write_csv("products_csv", repartition_if_needed(products_df))
    return read_csv(spark, out.path("products_csv"), products_df.schema)
