"""Exact summary statistics, box plots, histograms and density curves for a small number of series.

All are derived from value counts: the input is scanned once and reduced to one row per series and distinct
value, and every statistic is a weighted aggregate over that much smaller table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.columns import quoted
from shoplens.execution import materialize_bounded, create_local_df, materialize
from shoplens.functions.bins import equal_width_bin
from shoplens.functions.numbers import linspace_point
from shoplens.operators.joins import join_dimension
from shoplens.operators.quantiles import compute_series_quantiles

BOX_PLOT_COLUMNS = (
    "n",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "outliers",
)
MAX_SERIES = 10_000
IQR_MULTIPLIER = 1.5
SCATTER_GRID_SIZE = 20
NEGLIGIBLE_DENSITY = 1e-12
# Truncation radius in bandwidths. At this distance a Gaussian kernel is below 1e-48 of its peak.
KERNEL_CUTOFF = 15


@dataclass(frozen=True)
class Distribution:
    """Value counts for each series identified by `keys`: `n` rows per `value`, with null for missing values."""

    counts: DataFrame
    keys: list[str]

    @classmethod
    def of_groups(cls, df: DataFrame, keys: Sequence[str], column: str) -> Distribution:
        """Count the values of `column` grouped by low-cardinality `keys`, dropping rows with a null key or value."""
        values_df = df.select(
            *keys, F.col(column).cast("double").alias("value")
        ).dropna()
        return cls(
            materialize(values_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))),
            list(keys),
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> Distribution:
        """Build one series per numeric column, keyed by `column_name`, even if `df` is empty."""
        schema = "column_name string, value double, n bigint"
        counts_df = create_local_df(
            df.sparkSession, [(name, None, 0) for name in columns], schema
        ).coalesce(1)
        if columns:
            dtypes = dict(df.dtypes)
            # Also group by the low bits, so large ids that collide when cast to double stay distinct.
            value_exprs = [
                f"double({quoted(name)}), "
                + (f"{quoted(name)} & 4095" if dtypes[name] == "bigint" else "0L")
                for name in columns
            ]
            stack_args = ", ".join(
                f"{position}, {expr}" for position, expr in enumerate(value_exprs)
            )
            value_counts_df = (
                df.selectExpr(
                    f"stack({len(value_exprs)}, {stack_args}) AS (position, value, low_bits)"
                )
                .groupBy("position", "value", "low_bits")
                .count()
            )
            counts_df = counts_df.union(
                value_counts_df.select(
                    F.get(F.lit(list(columns)), "position"), "value", "count"
                )
            )
        return cls(materialize(counts_df), ["column_name"])

    def where(self, condition: Column) -> Distribution:
        """Filter to the series whose keys satisfy `condition`."""
        return Distribution(self.counts.where(condition), self.keys)

    def mapped(self, value_expr: Column) -> Distribution:
        """Replace each value with `value_expr`, an expression over the `value` and key columns."""
        return Distribution(self.counts.withColumn("value", value_expr), self.keys)

    @cached_property
    def summary(self) -> DataFrame:
        """Per-series counts, moments, quartiles, whiskers and outlier statistics.

        Computed on first access and cached, so all reports reuse it without another scan.
        """
        deviation = F.col("value") - F.col("median")
        within_bounds = "value BETWEEN lower_bound AND upper_bound"
        # Take moments about the median to avoid catastrophic cancellation in the variance.
        stats_df = (
            self.counts.join(F.broadcast(self._quartiles()), self.keys, "left")
            .groupBy(*self.keys, "q1", "median", "q3", "lower_bound", "upper_bound")
            .agg(
                F.expr("sum(if(value IS NULL, 0, n)) AS n"),
                F.expr("sum(if(value IS NULL, n, 0)) AS missing"),
                F.expr("count(value) AS distinct_values"),
                F.expr("min(value) AS minimum"),
                F.expr("max(value) AS maximum"),
                F.expr(f"min(value) FILTER (WHERE {within_bounds}) AS whisker_low"),
                F.expr(f"max(value) FILTER (WHERE {within_bounds}) AS whisker_high"),
                F.expr(f"sum(if(NOT {within_bounds}, n, 0)) AS outliers"),
                F.expr(f"min(value) FILTER (WHERE NOT {within_bounds}) AS min_outlier"),
                F.expr(f"max(value) FILTER (WHERE NOT {within_bounds}) AS max_outlier"),
                F.sum(F.col("n") * deviation).alias("first_moment"),
                F.sum(F.col("n") * deviation * deviation).alias("second_moment"),
            )
        )
        return self._per_series(
            stats_df.selectExpr(
                "* EXCEPT (first_moment, second_moment)",
                "median + try_divide(first_moment, n) AS mean",
                "try_divide(second_moment - try_divide(first_moment * first_moment, n), n - 1) AS variance",
                "sqrt(variance) AS std",
            )
        )

    def box(self) -> DataFrame:
        """Return box plot statistics. Whiskers are the most extreme values within the IQR fences."""
        return self.summary.select(*self.keys, *BOX_PLOT_COLUMNS)

    def outliers(self) -> DataFrame:
        """Summarize outliers using the IQR rule. Series with zero IQR get null bounds and no outliers."""
        iqr_df = self.summary.withColumn("iqr", F.col("q3") - F.col("q1"))
        return iqr_df.selectExpr(
            *map(quoted, self.keys),
            "n",
            "iqr",
            "if(iqr > 0, lower_bound, NULL) AS lower_bound",
            "if(iqr > 0, upper_bound, NULL) AS upper_bound",
            "if(iqr > 0, outliers, 0) AS outliers",
            "if(iqr > 0, 100 * outliers / n, 0) AS outlier_pct",
            "if(iqr > 0, min_outlier, NULL) AS min_outlier",
            "if(iqr > 0, max_outlier, NULL) AS max_outlier",
            """CASE WHEN n = 0 THEN 'no data' WHEN iqr = 0 THEN 'no spread'
                    WHEN mean > median THEN 'right' WHEN mean < median THEN 'left' ELSE 'balanced' END AS skew""",
        )

    def histogram(self, bins: int) -> DataFrame:
        """Compute an equal-width histogram per series, including empty bins. Constant series get a range of width 1."""
        ranges_df = self._per_series(
            self.counts.dropna(subset="value")
            .groupBy(*self.keys)
            .agg(
                F.expr("min(value) - if(min(value) = max(value), 0.5D, 0) AS low"),
                F.expr("max(value) + if(min(value) = max(value), 0.5D, 0) AS high"),
            )
        )
        low = F.col("low")
        high = F.col("high")
        bin_index = F.col("bin")
        binned_df = self.counts.dropna(subset="value").join(
            F.broadcast(ranges_df), self.keys
        )
        binned_df = binned_df.withColumn(
            "bin", equal_width_bin(F.col("value"), low, high, bins)
        ).drop("value")
        all_bins_df = ranges_df.withColumns(
            {"bin": F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), "n": F.lit(0)}
        )
        totals_df = (
            binned_df.unionByName(all_bins_df)
            .groupBy(*self.keys, "low", "high", "bin")
            .agg(F.sum("n").alias("n"))
        )
        return totals_df.select(
            *self.keys,
            "bin",
            linspace_point(bin_index, low, high, bins + 1).alias("bin_low"),
            linspace_point(bin_index + 1, low, high, bins + 1).alias("bin_high"),
            "n",
        )

    def density(self, num_points: int, margin: float = 0.0) -> DataFrame:
        """Compute a Gaussian KDE with Scott's bandwidth for each series with at least two distinct values.

        The curve is evaluated at `num_points` evenly spaced points and extends `margin` bandwidths beyond
        the data. Each distinct value contributes only to the grid points within its truncated kernel.
        """
        bandwidth = F.col("std") * F.pow("n", F.lit(-0.2))
        kernels_df = self._per_series(
            self.summary.where("minimum < maximum").select(
                *self.keys,
                F.monotonically_increasing_id().alias("curve"),
                F.col("n").alias("total"),
                bandwidth.alias("bandwidth"),
                (F.col("minimum") - margin * bandwidth).alias("low"),
                (F.col("maximum") + margin * bandwidth).alias("high"),
            )
        )
        step = f"((high - low) / {num_points - 1})"
        points_in_range = F.expr(
            f"""sequence(
            int(greatest(floor((value - {KERNEL_CUTOFF} * bandwidth - low) / {step}), 0)),
            int(least(ceil((value + {KERNEL_CUTOFF} * bandwidth - low) / {step}), {num_points - 1})))"""
        )
        x = linspace_point(F.col("point"), F.col("low"), F.col("high"), num_points)
        z = (x - F.col("value")) / F.col("bandwidth")
        kernel_sums_df = (
            self.counts.dropna(subset="value")
            .join(F.broadcast(kernels_df), self.keys)
            .withColumn("point", F.explode(points_in_range))
            .groupBy("curve", "point")
            .agg(F.sum(F.col("n") * F.exp(-0.5 * z * z)).alias("mass"))
        )
        density = F.col("mass") / (
            F.col("total") * F.col("bandwidth") * math.sqrt(2 * math.pi)
        )
        return (
            kernels_df.withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
            )
            .join(kernel_sums_df, ["curve", "point"], "left")
            .withColumns(
                {
                    "x": x,
                    "density": F.when(density >= NEGLIGIBLE_DENSITY, density).otherwise(
                        0.0
                    ),
                }
            )
            .select(*self.keys, "point", "x", "density", "bandwidth")
        )

    def _quartiles(self) -> DataFrame:
        rows = [
            (
                *series_key,
                q1,
                median,
                q3,
                q1 - IQR_MULTIPLIER * (q3 - q1),
                q3 + IQR_MULTIPLIER * (q3 - q1),
            )
            for series_key, (q1, median, q3) in compute_series_quantiles(
                self.counts, self.keys, (0.25, 0.5, 0.75)
            ).items()
        ]
        schema = StructType([self.counts.schema[key] for key in self.keys])
        for name in ("q1", "median", "q3", "lower_bound", "upper_bound"):
            schema.add(name, "double")
        return create_local_df(self.counts.sparkSession, rows, schema)

    def _per_series(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame with one row per series and embed the result in the query plan."""
        return materialize_bounded(df, MAX_SERIES, "series")


def bin_scatter_points(
    df: DataFrame,
    keys: Sequence[str],
    axes: tuple[str, str],
    bins: int = SCATTER_GRID_SIZE,
    equal_axes: bool = False,
) -> DataFrame:
    """Bin two columns into a 2D histogram of counts `n` per group, so scatter plot size doesn't grow with the data.

    Each axis produces three columns: the bin index `<axis>_cell` and the grid bounds `<axis>_min` and `<axis>_max`.
    """
    points_df = df.select(*keys, *axes).dropna(subset=list(axes))
    bounds_df = points_df.groupBy(*keys).agg(
        *[
            F.min(F.least(*axes) if equal_axes else axis).alias(f"{axis}_min")
            for axis in axes
        ],
        *[
            F.max(F.greatest(*axes) if equal_axes else axis).alias(f"{axis}_max")
            for axis in axes
        ],
    )
    bin_exprs = [
        equal_width_bin(
            F.col(axis), F.col(f"{axis}_min"), F.col(f"{axis}_max"), bins
        ).alias(f"{axis}_cell")
        for axis in axes
    ]
    grouped = join_dimension(points_df, bounds_df, keys).groupBy(
        *keys, *bin_exprs, *bounds_df.drop(*keys).columns
    )
    return grouped.agg(F.count("*").alias("n"))
