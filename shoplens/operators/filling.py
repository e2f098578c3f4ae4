"""Rule-based imputation of missing values. Rules whose columns are absent are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import RATE_COLUMNS, ROW_ID, UNKNOWN, get_existing_columns
from shoplens.operators.joins import Dimension

# The marketplace omits these fields when a product has no sales, badge or seller.
ZERO_FILL_COLUMNS = (
    "quantity_sold",
    "is_freeship_xtra",
    "is_authentic",
    "is_official",
    "store_id",
)
STATUS_TO_RATE = {f"{rate}_status": rate for rate in RATE_COLUMNS}
TEXT_FILL_COLUMNS = ("brand_name", "origin", "store_name", *STATUS_TO_RATE)


def fill_zeros(df: DataFrame) -> DataFrame:
    """Fill missing sales, badges and store ids with 0."""
    return df.fillna(0, get_existing_columns(df, ZERO_FILL_COLUMNS))


@dataclass(frozen=True)
class TextImputer:
    """Imputes text columns from each store's first non-null name and the mode of each status column (`grades`)."""

    store_names: Dimension | None
    grades: dict[str, str]

    @classmethod
    def fit(cls, df: DataFrame) -> TextImputer:
        """Compute the store name lookup and status modes from the non-null values in `df`."""
        store_names = None
        if {"store_id", "store_name"} <= set(df.columns):
            by_store = df.dropna(subset=["store_id", "store_name"]).groupBy("store_id")
            store_names = Dimension.of(
                by_store.agg(F.min_by("store_name", ROW_ID).alias("_first_name")),
                ["store_id"],
            )
        return cls(
            store_names,
            compute_column_modes(df, get_existing_columns(df, STATUS_TO_RATE)),
        )

    def transform(self, df: DataFrame, demand: DataFrame | None = None) -> DataFrame:
        """Impute store names, and statuses whose parsed rate is non-null. Remaining text nulls become 'Unknown'.

        `demand` is passed through to `Dimension.attach`.
        """
        fill_exprs = {
            status: F.coalesce(
                status, F.when(F.col(STATUS_TO_RATE[status]).isNotNull(), mode)
            )
            for status, mode in self.grades.items()
            if STATUS_TO_RATE[status] in df.columns
        }
        if self.store_names:
            df = self.store_names.attach(
                df, F.expr("store_name IS NULL AND store_id IS NOT NULL"), demand
            )
            fill_exprs["store_name"] = F.coalesce("store_name", "_first_name")
        return (
            df.withColumns(fill_exprs)
            .drop("_first_name")
            .fillna(UNKNOWN, get_existing_columns(df, TEXT_FILL_COLUMNS))
        )


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, skipping all-null columns. Ties go to the first in code-point order."""
    if not columns:
        return {}
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return dict(
        counts_df.groupBy("column_name")
        .agg(F.expr("min_by(value, struct(-count, value))"))
        .collect()
    )
