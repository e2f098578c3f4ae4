"""Shared job setup: product table readers and resumable output folders validated against their inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, get_existing_columns
from shoplens.execution import repartition_if_needed
from shoplens.operators.coercion import cast_product_columns
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.schemas import PRODUCT_FIELDS
from shoplens.sources.tables import read_with_inferred_schema, read_table, table_path

# Start of the latest weekly crawl: the default cutoff between training rows and new rows.
LATEST_CRAWL_START = "2024-03-25"


def read_typed_columns(
    spark: SparkSession, data_dir: str, *columns: str, on_all_cores: bool = False
) -> DataFrame:
    """Read `columns` from `raw_products`, casting numbers to finite doubles and rates to fractions.

    Set `on_all_cores` when the per-row work outweighs the cost of repartitioning a small table.
    """
    raw_df = read_table(spark, data_dir, "raw_products").selectExpr(*columns)
    return cast_product_columns(
        repartition_if_needed(raw_df) if on_all_cores else raw_df
    )


def read_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `row_id` and the product columns present in `raw_products`, without casting."""
    raw_df = read_with_inferred_schema(spark, data_dir, "raw_products")
    return raw_df.selectExpr(*get_existing_columns(raw_df, [ROW_ID, *PRODUCT_FIELDS]))


def is_crawled_since(cutoff: str) -> Column:
    """Return a predicate for rows crawled at or after `cutoff`, compared without time zone conversion."""
    return F.col("crawled_at") >= F.lit(cutoff).cast("timestamp_ntz")


def open_resumable_output(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: str
) -> OutputFolder:
    """Open the output folder of a job that skips completed steps, which is only safe if its inputs are unchanged.

    The path and size of the input `tables` are recorded in the folder. Resuming with different ones raises ValueError.
    """
    out = OutputFolder.open(spark, out_dir)
    paths = {name: table_path(data_dir, name) for name in tables}
    current_inputs = {
        name: {"path": path, "bytes": files.size_in_bytes(spark, path)}
        for name, path in paths.items()
    }
    recorded_inputs = out.read_report("inputs") if out.has_report("inputs") else {}
    if changed := [
        name
        for name in current_inputs
        if recorded_inputs.get(name, current_inputs[name]) != current_inputs[name]
    ]:
        raise ValueError(
            f"{out.root} holds work on other input ({', '.join(changed)}); choose a new folder."
        )
    if not current_inputs.keys() <= recorded_inputs.keys():
        out.report("inputs", recorded_inputs | current_inputs)
    return out
