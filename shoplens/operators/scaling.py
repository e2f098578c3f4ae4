"""Per-column transformers that are fitted on one DataFrame and can be saved and applied to another.

Each stores two parameters per column and transforms with a single projection, so it also works on streaming DataFrames.
To save one, write `dataclasses.asdict(transformer)` as a report; restore it with `Transformer(**report)`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoplens.columns import (
    CAPPED_COLUMNS,
    LOG_SCALED_COLUMNS,
    get_existing_columns,
    quoted,
)
from shoplens.functions.literals import sql_double
from shoplens.operators.quantiles import compute_column_quantiles


@dataclass(frozen=True)
class Winsorizer:
    """Clips each column to its fitted lower and upper limits. Columns with no values at fit time are not clipped."""

    limits: dict[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = CAPPED_COLUMNS,
        lower: float = 0.01,
        upper: float = 0.99,
    ) -> Winsorizer:
        """Compute exact percentile limits for the `columns` present in `df`."""
        return cls(
            compute_column_quantiles(
                df, get_existing_columns(df, columns), (lower, upper)
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip values to the fitted limits, preserving nulls."""
        return _apply_formula(
            df,
            self.limits,
            "CASE WHEN {x} < {0} THEN {0} WHEN {x} > {1} THEN {1} ELSE {x} END",
        )


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each column by its fitted minimum and maximum, treating nulls as 0."""

    ranges: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        """Compute each column's range. Empty input defaults to [0, 1], which leaves values unscaled."""
        return cls(
            _compute_column_stats(
                df,
                columns,
                "coalesce(min(coalesce({x}, 0D)), 0D)",
                "coalesce(max(coalesce({x}, 0D)), 1D)",
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Map the fitted range to [0, 1] without clipping. Constant columns are only shifted."""
        return _apply_formula(
            df, self.ranges, "(coalesce({x}, 0D) - {0}) / if({1} > {0}, {1} - {0}, 1)"
        )


@dataclass(frozen=True)
class Standardizer:
    """Standardizes each column using its fitted mean and population standard deviation."""

    moments: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute each column's moments, ignoring nulls. Constant columns get a standard deviation of exactly 0."""
        return cls(
            _compute_column_stats(
                df,
                columns,
                "coalesce(avg({x}), 0D)",
                "if(min({x}) < max({x}), stddev_pop({x}), 0D)",
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale to zero mean and unit variance. Constant columns become 0 and nulls are preserved."""
        return _apply_formula(
            df, self.moments, "if({1} > 0, ({x} - {0}) / {1}, nvl2({x}, 0D, NULL))"
        )


def log_transform(
    df: DataFrame, columns: Sequence[str] = LOG_SCALED_COLUMNS
) -> DataFrame:
    """Apply ln(1 + max(0, x)) to the `columns` present in `df`, preserving nulls."""
    return _apply_formula(df, dict.fromkeys(columns, ()), "log1p(if({x} < 0, 0, {x}))")


def cap_and_log(df: DataFrame) -> DataFrame:
    """Limit outliers by winsorizing measures at their 1st and 99th percentiles, then log-transforming the long-tailed ones."""
    return log_transform(Winsorizer.fit(df).transform(df))


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> dict[str, list[float]]:
    """Compute all `aggregates` for all `columns` in a single pass. `{x}` is the placeholder for the column."""
    if not columns:
        return {}
    row = df.selectExpr(
        *[f"array({', '.join(aggregates)})".format(x=quoted(name)) for name in columns]
    ).first()
    return dict(zip(columns, row, strict=True))


def _apply_formula(
    df: DataFrame, params_by_column: dict[str, Sequence[float]], formula: str
) -> DataFrame:
    """Apply `formula` to each fitted column, where `{x}` is the column and `{0}`, `{1}` are its parameters."""
    projection = []
    for name in df.columns:
        expr = quoted(name)
        if name in params_by_column:
            expr = f"{formula.format(*map(sql_double, params_by_column[name]), x=expr)} AS {expr}"
        projection.append(expr)
    return df.selectExpr(*projection)
