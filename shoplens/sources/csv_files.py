"""CSV readers and writers for exchanging tables with other tools.

Files are UTF-8 with a header, quoted fields and doubled inner quotes; backslashes are not escape
characters. Strings round-trip unchanged, except that empty strings, like non-finite numbers, are read back as null.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.columns import quoted
from shoplens.operators.coercion import nullify_non_finite
from shoplens.sources import files

# An explicit line separator stops the reader from normalising carriage returns inside quoted fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so limit the size of each file.
ROWS_PER_FILE = 500_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df` configured with this CSV dialect. Array columns are serialised as JSON."""
    json_cols = {
        name: F.to_json(quoted(name))
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }
    writer = nullify_non_finite(df).withColumns(json_cols).write.format("csv")
    return writer.options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read `csv_writer` output with an explicit schema. Fails if a header or row does not match the schema."""
    return _strict_reader(spark, path).schema(schema).options(**CSV_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV from any tool, with any line ending, as string columns named by the header."""
    read_options = {
        option: value for option, value in CSV_OPTIONS.items() if option != "lineSep"
    }
    return _strict_reader(spark, path).options(**read_options).csv(path)


def _strict_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file or folder at {path}.")
    return spark.read.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
