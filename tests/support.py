"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import TypeVar

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import create_local_df
from shoplens.sources.schemas import TABLE_SCHEMAS

T = TypeVar("T")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
CRAWL_START = datetime(2024, 4, 1)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    return create_local_df(spark, rows, schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, f"position int, value {data_type}", *enumerate(values)
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            df.select("position", function(F.col("value"))).collect()
        )
    ]


def create_indexed_df(spark: SparkSession, **columns: Iterable[float]) -> DataFrame:
    """Create a DataFrame of double columns with a zero-based `row_id`, in up to three partitions. NaN becomes null."""
    rows = [
        (row_id, *(None if math.isnan(value) else float(value) for value in values))
        for row_id, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return create_df(
        spark,
        ", ".join(["row_id bigint", *(f"{name} double" for name in columns)]),
        *rows,
    ).coalesce(3)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every file under `directory`, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_partial_write(table_path: str) -> None:
    """Simulate a crash during a write by removing the `_SUCCESS` marker and adding a corrupt part file."""
    Path(table_path, "_SUCCESS").unlink()
    # The corrupt content is synthetic test data.
    Path(table_path, "part-99999-broken").write_text('"cut off')


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table to `directory` as Parquet. Omitted tables are empty and omitted fields are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the input table `name`."""
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def make_product_row(row_id: int, **values) -> dict:
    """Build a raw product row with defaults for the non-nullable columns."""
    required = {
        "product_url": f"p{row_id}",
        "category_id": 1,
        "category_root_name": "Books",
    }
    return {"row_id": row_id, "crawled_at": datetime(2024, 3, 4), **required, **values}


def make_response_row(
    response_id: int,
    body: dict | str | None,
    minute: float = 0,
    status: int | None = 200,
    **request,
) -> dict:
    """Build a raw response row fetched `minute` minutes after `CRAWL_START`."""
    text = json.dumps(body) if isinstance(body, dict) else body
    fetched_at = CRAWL_START + timedelta(minutes=minute)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": text,
        **request,
    }


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, run: Callable[..., T]
) -> Iterator[Callable[..., T]]:
    """Submit `run(**params)` to a thread pool for every selected test that uses the calling fixture.

    Spark scheduling overhead dominates queries on small tables, so running them concurrently is much faster.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            frozenset(params.items()): pool.submit(run, **params)
            for params in test_params
        }
        yield lambda **params: futures[frozenset(params.items())].result()
        pool.shutdown(cancel_futures=True)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. Floats match within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(
            table.select(sort_columns).to_pylist(),
            key=lambda row: _sort_key(row.values()),
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected and type(actual) is type(expected)


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]
