"""Align a separately encoded crawl with a model's training schema."""

from pyspark.sql import DataFrame

from shoplens.columns import ROW_ID, quoted
from shoplens.execution import create_local_df
from shoplens.operators.encoding import add_missing_columns
from shoplens.sources.outputs import OutputFolder

SCHEMA = "column_name string, status string, train_ones bigint, test_ones bigint, test_rows bigint"


def conform_test_table(
    train_df: DataFrame, test_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write `test_df` with any missing indicator columns from `train_df` zero-filled, and return a summary.

    The summary has one row per indicator column: its status ('shared', 'added' or 'extra'), its count of ones
    in each table, and its non-null count in the written table.
    """
    conformed_df = output.write(
        "conformed_test", add_missing_columns(test_df, train_df)
    )
    train_counts = _compute_indicator_counts(train_df)
    test_counts = _compute_indicator_counts(conformed_df)
    rows = []
    for name, (ones_count, non_null_count) in test_counts.items():
        status = (
            "extra"
            if name not in train_counts
            else "shared" if name in test_df.columns else "added"
        )
        rows.append(
            (
                name,
                status,
                train_counts.get(name, (0, 0))[0],
                ones_count,
                non_null_count,
            )
        )
    return create_local_df(output.spark, rows, SCHEMA)


def _compute_indicator_counts(df: DataFrame) -> dict[str, tuple[int, int]]:
    columns = [name for name in df.columns if name != ROW_ID]
    if not columns:
        return {}
    counts = df.selectExpr(
        *[
            f"array(count_if({quoted(name)} = 1), count({quoted(name)}))"
            for name in columns
        ]
    ).first()
    return dict(zip(columns, map(tuple, counts), strict=True))
