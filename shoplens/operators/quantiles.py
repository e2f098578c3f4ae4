"""Exact quantiles for a small number of large series, without sorting or shuffling their values.

Spark's exact `percentile` collects all distinct values of a group in one task. This module instead builds a
histogram of order-preserving buckets in one pass. A requested position is resolved if it is the first or last in
its bucket, or if the bucket holds a single distinct value; the few unresolved buckets are subdivided. Each pass
narrows them 4096-fold, so one or two passes are typical and trillions of distinct values need about four.

Series are identified by low-cardinality key columns, such as column names, bins or flags. For an arbitrary
number of groups, see `ranks.compute_group_quantiles`.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.execution import collect_bounded, create_local_df

# Values span many orders of magnitude, so the initial buckets are 1/1024 wide on a log scale.
INITIAL_BUCKET_EXPR = "floor(signum({0}) * log1p(abs(double({0}))) * 1024)"
# In a range with few rows, each value gets its own bucket, which fully resolves the range.
REFINED_BUCKET_EXPR = (
    "if(size <= 16384, value, floor((value - low) / (high - low) * 4096))"
)
MAX_BUCKETS = 5_000_000


@dataclass
class OrderStatistics:
    """The number of values in a series, and its values at selected zero-based sorted positions."""

    n: int
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, fraction: float) -> float:
        """Return the linearly interpolated quantile. Both adjacent positions must be present in `at`."""
        position = _quantile_position(fraction, self.n)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)


@dataclass(frozen=True)
class _ValueRange:
    """The values of a series from `low` to `high`, occupying `size` sorted positions beginning at `start`."""

    series: tuple
    low: float
    high: float
    start: int
    size: int

    def value_at(self, position: int) -> float | None:
        if position == self.start or self.low == self.high:
            return self.low
        return self.high if position == self.start + self.size - 1 else None


@dataclass(frozen=True)
class _Buckets:
    """The non-empty histogram buckets of a series or value range, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    def holding(self, series: tuple, position: int, start: int) -> _ValueRange:
        ends = start + np.cumsum(self.sizes)
        index = np.searchsorted(ends, position, side="right")
        size = int(self.sizes[index])
        return _ValueRange(
            series,
            self.lows[index].item(),
            self.highs[index].item(),
            int(ends[index]) - size,
            size,
        )


def compute_order_statistics(
    values_df: DataFrame,
    keys: Sequence[str],
    get_positions: Callable[[int], Iterable[int]],
) -> dict[tuple, OrderStatistics]:
    """Return each series' values at the sorted positions given by `get_positions(n)`.

    `values_df` has non-null `keys`, a double or bigint `value`, and a frequency weight `n`. Null values are
    skipped, and series without values are omitted.
    """
    values_df = values_df.where("value IS NOT NULL")
    stats_by_series: dict[tuple, OrderStatistics] = {}
    pending: list[tuple[int, _ValueRange]] = []
    for series, buckets in _count_buckets(
        values_df, keys, INITIAL_BUCKET_EXPR.format("value")
    ).items():
        stats_by_series[series] = OrderStatistics(int(buckets.sizes.sum()))
        pending += [
            (position, buckets.holding(series, position, 0))
            for position in get_positions(stats_by_series[series].n)
        ]
    while pending:
        unresolved: dict[_ValueRange, list[int]] = defaultdict(list)
        for position, value_range in pending:
            if (value := value_range.value_at(position)) is None:
                unresolved[value_range].append(position)
            else:
                stats_by_series[value_range.series].at[position] = value
        pending = _refine_ranges(values_df, keys, unresolved) if unresolved else []
    return stats_by_series


def compute_series_quantiles(
    values_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> dict[tuple, list[float]]:
    """Return linearly interpolated quantiles per series. See `compute_order_statistics` for the input schema."""

    def get_positions(n: int) -> set[int]:
        return {
            round_fn(_quantile_position(fraction, n))
            for fraction in fractions
            for round_fn in (math.floor, math.ceil)
        }

    stats_by_series = compute_order_statistics(values_df, keys, get_positions)
    return {
        series: [stats.quantile(fraction) for fraction in fractions]
        for series, stats in stats_by_series.items()
    }


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Return quantiles for each of the double `columns`, computed in shared passes. All-null columns are omitted."""
    if not columns:
        return {}
    values_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "n", F.lit(1)
    )
    quantiles = compute_series_quantiles(values_df, ["column_name"], fractions)
    return {name: quantiles[(name,)] for name in columns if (name,) in quantiles}


def _quantile_position(fraction: float, n: int) -> Fraction:
    return Fraction(str(fraction)) * (n - 1)


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> dict[tuple, _Buckets]:
    histogram_df = values_df.groupBy(*keys, F.expr(bucket_expr).alias("bucket")).agg(
        F.expr("min(value) AS low"), F.expr("max(value) AS high"), F.expr("sum(n) AS n")
    )
    buckets = (
        collect_bounded(histogram_df, MAX_BUCKETS, "quantile buckets")
        .to_pandas()
        .sort_values("low")
    )
    groups = buckets.groupby(list(keys)) if keys else [((), buckets)]
    return {
        key: _Buckets(
            rows["low"].to_numpy(), rows["high"].to_numpy(), rows["n"].to_numpy()
        )
        for key, rows in groups
        if len(rows)
    }


def _refine_ranges(
    values_df: DataFrame, keys: Sequence[str], unresolved: dict[_ValueRange, list[int]]
) -> list[tuple[int, _ValueRange]]:
    value_type = values_df.schema["value"].dataType
    schema = StructType([values_df.schema[key] for key in keys])
    schema.add("span", "integer").add("low", value_type).add("high", value_type).add(
        "size", "long"
    )
    rows = [
        (
            *value_range.series,
            range_id,
            value_range.low,
            value_range.high,
            value_range.size,
        )
        for range_id, value_range in enumerate(unresolved)
    ]
    ranges_df = create_local_df(values_df.sparkSession, rows, schema).withColumn(
        "coarse", F.expr(INITIAL_BUCKET_EXPR.format("low"))
    )
    in_range_df = (
        values_df.withColumn("coarse", F.expr(INITIAL_BUCKET_EXPR.format("value")))
        .join(F.broadcast(ranges_df), [*keys, "coarse"])
        .where("value BETWEEN low AND high")
    )
    refined_buckets = _count_buckets(in_range_df, ["span"], REFINED_BUCKET_EXPR)
    return [
        (
            position,
            refined_buckets[(range_id,)].holding(
                value_range.series, position, value_range.start
            ),
        )
        for range_id, (value_range, positions) in enumerate(unresolved.items())
        for position in positions
    ]
