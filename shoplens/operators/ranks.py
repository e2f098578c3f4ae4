"""Exact ranks and quantiles within any number of groups, robust to skewed group sizes.

A window partitioned by group would send each whole group to one task. Instead, the distinct values are
range-partitioned, sorted and split into slices of bounded size. Windows run within each slice, and only the
slice totals are combined per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.execution import materialize

VALUES_PER_SLICE = 2**14


def with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below`, the number of rows in the group with a smaller value, and `total`, the group's row count.

    `counts_df` has one row per group and non-null `value`, with its frequency in `n`.
    """
    sorted_df = counts_df.repartitionByRange(*keys, "value").sortWithinPartitions(
        *keys, "value"
    )
    slice_cols = {
        "_group": F.struct(*keys),
        "_slice": F.expr(f"monotonically_increasing_id() DIV {VALUES_PER_SLICE}"),
    }
    # Range partition bounds come from a sample, so materialise the slices to keep both reads consistent.
    sliced_df = materialize(sorted_df.withColumns(slice_cols))
    group_window = Window.partitionBy("_group")
    offsets_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(F.sum("n").alias("size"))
        .select(
            "_group",
            "_slice",
            (F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum("n").over(slice_window)
    cumulative_df = sliced_df.withColumn("_running", running_total).join(
        offsets_df, ["_group", "_slice"]
    )
    return cumulative_df.select(
        *counts_df.columns, F.expr("_offset + _running - n AS below"), "total"
    )


def compute_centred_ranks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each value's `rank` within its group, minus the group's mean rank. Ties get their average rank."""
    return with_cumulative_counts(counts_df, keys).select(
        *keys, "value", F.expr("below + (n - total) / 2 AS rank")
    )


def compute_group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: dict[str, float]
) -> DataFrame:
    """Return each group's non-null count `n` and interpolated quantiles, in columns named by the keys of `fractions`."""
    values_df = df.select(*keys, F.col(column).alias("value")).dropna(subset="value")
    cumulative_df = with_cumulative_counts(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("n")), keys
    )
    quantile_exprs = []
    for name, fraction in fractions.items():
        position = (F.col("total") - 1) * fraction
        lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
        upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
        quantile_exprs.append(
            (lower + (upper - lower) * (F.max(position) % 1)).alias(name)
        )
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_exprs)
