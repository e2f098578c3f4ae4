"""Import external crawl files into the table format that the jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID
from shoplens.functions.numbers import parse_id, parse_number
from shoplens.sources.csv_files import read_csv_as_text
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.schemas import PRODUCT_FIELDS
from shoplens.sources.tables import read_table, table_path

PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "double": parse_number,
    "bigint": parse_id,
    "int": parse_id,
}


def import_products_csv(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Turn a CSV file or folder of products into `raw_products.parquet`, so that the other jobs can read it.

    Columns are found by the header; absent ones and unreadable numbers become null. Row ids rise with the
    position in each file, and `crawled_at` is the time the file was last changed. An existing table is
    input to other jobs, and so is never replaced.
    """
    csv_df = read_csv_as_text(spark, csv_path)
    out = OutputFolder.open(spark, out_dir)
    raw_columns = {
        name: F.col(name) if name in csv_df.columns else F.lit(None).cast("string")
        for name in PRODUCT_FIELDS
    }
    products_df = csv_df.select(
        F.monotonically_increasing_id().alias(ROW_ID),
        *[
            PARSERS_BY_TYPE[dtype](raw_columns[name]).try_cast(dtype).alias(name)
            for name, dtype in PRODUCT_FIELDS.items()
        ],
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("crawled_at"),
    )
    products_df.write.mode("errorifexists").parquet(
        table_path(out.root, "raw_products")
    )
    return read_table(spark, out.root, "raw_products")
