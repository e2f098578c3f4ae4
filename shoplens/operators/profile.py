"""Table profiling reports with one row per column. Each scans the table once, regardless of the column count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.columns import quoted
from shoplens.execution import create_local_df
from shoplens.functions.literals import typed_literal

MISSING_THRESHOLD_PCT = 25
SKETCH_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# These sizes give a rank error of about 1 in 3000 and a distinct count standard error of 0.4%.
QUANTILE_SKETCH_SIZE = 8192
DISTINCT_SKETCH_BITS = 16
SKETCH_MERGE_BUCKETS = 64


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's `position`, `data_type` and `kind`, with its `present` and `missing` value counts."""
    column_metadata = [
        {
            "column_name": name,
            "data_type": data_type,
            "kind": "text" if data_type == "string" else "numeric",
        }
        for name, data_type in df.dtypes
    ]
    metadata_literal = typed_literal(
        column_metadata,
        "array<struct<column_name: string, data_type: string, kind: string>>",
    )
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return (
        df.selectExpr(
            "count(*) AS total", f"CAST(array({counts_sql}) AS array<bigint>) AS counts"
        )
        .select("total", F.posexplode("counts").alias("position", "present"))
        .withColumn("description", F.get(metadata_literal, "position"))
        .selectExpr(
            "position + 1 AS position",
            "description.*",
            "present",
            "total - present AS missing",
        )
    )


def summarize_missing_values(
    counts_df: DataFrame, threshold_pct: float = MISSING_THRESHOLD_PCT
) -> DataFrame:
    """Compute the missing percentage per column and overall (as column '*') from `column_counts` output."""
    per_column_and_overall = counts_df.groupingSets(
        [["column_name", "kind"], []], "column_name", "kind"
    )
    totals_df = per_column_and_overall.agg(
        F.sum("missing").alias("missing"), F.expr("sum(present + missing) AS cells")
    )
    return (
        totals_df.where("cells > 0")
        .selectExpr(
            "coalesce(column_name, '*') AS column_name",
            "coalesce(kind, 'all') AS kind",
            "missing",
            "100 * missing / cells AS missing_pct",
        )
        .withColumn("over_limit", F.col("missing_pct") > threshold_pct)
    )


def count_distinct_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `distinct_values` count for each string column, omitting all-null columns."""
    if not columns:
        return create_local_df(
            df.sparkSession, [], "column_name string, distinct_values bigint"
        )
    distinct_df = (
        df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    return distinct_df.groupBy("column_name").agg(F.count("*").alias("distinct_values"))


def summarize_categories(df: DataFrame, category_col: str, item_col: str) -> DataFrame:
    """Return each category's `row_count`, distinct item count as `products`, `share` of all rows and `size_rank`.

    The ranking window is unpartitioned and holds one row per category, so `category_col` should have low cardinality.
    """
    counts_df = df.groupBy(category_col).agg(
        F.count("*").alias("row_count"), F.count_distinct(item_col).alias("products")
    )
    rank_window = Window.orderBy(F.desc("row_count"), category_col)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "share": F.col("row_count") / F.sum("row_count").over(total_window),
            "size_rank": F.row_number().over(rank_window),
        }
    )


def profile_with_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, minima and maxima, and approximate distinct counts and percentiles using fixed-size sketches.

    Each input partition builds its own sketches, which are merged in two stages so no single task receives them all.
    """
    placeholders_df = create_local_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value double",
    )
    values_df = df.unpivot([], list(columns), "column_name", "value").union(
        placeholders_df.coalesce(1)
    )
    value = F.col("value")
    partial_sketches_df = (
        values_df.withColumn("lane", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(
            F.count(value).alias("n"),
            F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
            ).alias("distinct"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias("ranks"),
        )
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double("ranks", QUANTILE_SKETCH_SIZE).alias("ranks"),
    )
    percentiles = {
        name: F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(fraction))
        )
        for name, fraction in SKETCH_QUANTILES.items()
    }
    return merged_df.withColumns(percentiles).drop("ranks")
