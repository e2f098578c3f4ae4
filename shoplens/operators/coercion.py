"""Type coercion for product tables: measures, flags and rates are cast to finite doubles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import (
    FLAG_COLUMNS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMNS,
    get_existing_columns,
    quoted,
)
from shoplens.functions.numbers import parse_id, parse_number, parse_percent


def nullify_non_finite(df: DataFrame, as_double: Sequence[str] = ()) -> DataFrame:
    """Cast floating-point columns and those in `as_double` to double, replacing NaN and infinity with null."""
    projection = []
    for name, data_type in df.dtypes:
        expr = quoted(name)
        if data_type in ("double", "float") or name in as_double:
            expr = f"if(abs(double({expr})) < double('inf'), double({expr}), NULL) AS {expr}"
        projection.append(expr)
    return df.selectExpr(*projection)


def rates_to_fractions(
    df: DataFrame, columns: Sequence[str] = RATE_COLUMNS
) -> DataFrame:
    """Parse rate strings as fractions, inferring the unit once per column.

    Sellers sometimes omit the percent sign, so if any value in a column contains '%', all of its values
    are treated as percentages and divided by 100.
    """
    columns = _string_columns(df, columns)
    percent_columns = _columns_with_percent_sign(df, columns)
    return df.withColumns(
        {
            name: parse_percent(F.col(name)) / (100 if name in percent_columns else 1)
            for name in columns
        }
    )


def rate_divisors(df: DataFrame) -> dict[str, int]:
    """Return the divisor that `rates_to_fractions` would apply to each string-typed rate column."""
    columns = _string_columns(df, RATE_COLUMNS)
    percent_columns = _columns_with_percent_sign(df, columns)
    return {name: 100 if name in percent_columns else 1 for name in columns}


def apply_rate_divisors(df: DataFrame, divisors: Mapping[str, int]) -> DataFrame:
    """Parse rate strings using previously inferred divisors. Values containing '%' are always divided by 100."""
    fractions = {
        name: parse_percent(F.col(name))
        / F.when(F.col(name).contains("%"), 100).otherwise(divisors[name])
        for name in _string_columns(df, list(divisors))
    }
    return df.withColumns(fractions)


def cast_product_columns(df: DataFrame) -> DataFrame:
    """Cast the string or numeric product columns in `df` to their target types. Unparseable strings become null."""
    parsed = {
        name: _parse_column(name)
        for name in _string_columns(df, ID_COLUMNS + MEASURE_COLUMNS + FLAG_COLUMNS)
    }
    return rates_to_fractions(
        nullify_non_finite(
            df.withColumns(parsed), as_double=MEASURE_COLUMNS + FLAG_COLUMNS
        )
    )


def count_coercion_losses(raw_df: DataFrame) -> DataFrame:
    """Count non-null (`filled`), parsed (`converted`) and unparseable (`lost`) values per numeric column.

    All columns of `raw_df` must still be strings.
    """
    columns = get_existing_columns(
        raw_df, MEASURE_COLUMNS + FLAG_COLUMNS + RATE_COLUMNS
    )
    count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.count(_parse_column(name)).alias("converted"),
        )
        for name in columns
    ]
    counts_df = raw_df.agg(F.array(*count_exprs).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.withColumn("lost", F.col("filled") - F.col("converted"))


def _parse_column(name: str) -> Column:
    parse = (
        parse_id
        if name in ID_COLUMNS
        else parse_percent if name in RATE_COLUMNS else parse_number
    )
    return parse(F.col(name))


def _string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "string"
    ]


def _columns_with_percent_sign(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the columns containing '%'. Scans stop at each column's first match, usually in the first few rows."""
    percent_columns: set[str] = set()
    while pending := [name for name in columns if name not in percent_columns]:
        has_percent_df = df.selectExpr(
            *[f"contains({quoted(name)}, '%') AS {quoted(name)}" for name in pending]
        )
        row = has_percent_df.where(" OR ".join(map(quoted, pending))).first()
        if row is None:
            break
        percent_columns.update(name for name in pending if row[name])
    return percent_columns
