"""Deduplication and top-N selection by key.

Every operator here reduces each input partition before the shuffle, so even a skewed key covering a third
of the table sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key. Null is treated as a regular key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("chosen")
    )
    return latest_df.select(*keys, "chosen.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based rank in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default), Spark applies the
    limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def limit_duplicates(
    df: DataFrame, columns: Sequence[str], max_copies: int
) -> DataFrame:
    """Keep the first `max_copies` rows by row id for each distinct value of `columns`, ranked in `place`.

    Also adds `fingerprint`, a hash of the columns. Sorting by the hash first avoids most vector comparisons.
    """
    return top_n_per_key(
        df.withColumn("fingerprint", F.xxhash64(*columns)),
        ["fingerprint", *columns],
        [ROW_ID],
        max_copies,
    )


def deduplicate_keep_first(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row by row id for each key, with its row count in `copies`. All null-key rows are kept."""
    null_key_row_id = F.when(F.col(key).isNull(), F.col(ROW_ID))
    deduplicated_df = df.groupBy(key, null_key_row_id).agg(
        F.min_by(F.struct(*df.columns), ROW_ID).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select("first.*", "copies")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated values in each of the `keys` columns. Null counts as a value."""
    key_map = F.create_map(
        *[expr for key in keys for expr in (F.lit(key), F.col(key).cast("string"))]
    )
    return (
        df.select(
            ROW_ID,
            F.explode(key_map.cast("map<string, string>")).alias(
                "key_column", "key_value"
            ),
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("occurrences"),
            (F.count("*") - 1).alias("repeats"),
            F.min(ROW_ID).alias("first_row_id"),
        )
        .where("occurrences > 1")
    )
