"""Test query plan properties that affect performance on large tables."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.catalog import JOBS
from shoplens.execution import repartition_if_needed
from shoplens.operators import origins
from shoplens.sql_specs import load_spec
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    run_duckdb_sql,
)


def count_table_scans(table_name: str, plans: list[str]) -> int:
    """Count scans of the table across plans. Adaptive plans are listed twice, so only the initial plan is counted."""
    scan_count = 0
    for plan in plans:
        plan_tree = plan.partition("\n\n")[0].rpartition("== Initial Plan ==")[2]
        node_ids = re.findall(
            rf"(\(\d+\)) Scan .*\n(?:.+\n)*?Location: .*/{table_name}\]", plan
        )
        scan_count += sum(node_id in plan_tree for node_id in node_ids)
    return scan_count


def test_cleaning_scans_raw_table_at_most_five_times_without_broadcasts(
    spark, odd_dir, nothing_is_small
):
    with recorded_plans(spark) as plans:
        JOBS["clean_products"](spark, odd_dir)
    # Detecting the unit of the rate columns may require one extra scan.
    assert 4 <= count_table_scans("raw_products.parquet", plans) <= 5


@pytest.mark.parametrize("name", ["approx_measure_profile"])
def test_summaries_run_in_jvm_and_preserve_scan_parallelism(spark, small_dir, name):
    with recorded_plans(spark) as plans:
        JOBS[name](spark, small_dir).collect()
    assert plans and not any(
        re.search(r"Arrow|Python|Coalesce\n.*\nArguments: (?!1\n)", plan)
        for plan in plans
    )


@pytest.mark.parametrize(("inlined_aliases", "shuffles_rows"), [(4, False), (3, True)])
def test_canonical_origins_shuffles_only_above_inline_alias_limit(
    spark, odd_dir, nothing_is_small, monkeypatch, inlined_aliases, shuffles_rows
):
    monkeypatch.setattr(origins, "MAX_INLINED_ALIASES", inlined_aliases)
    origins_df = JOBS["canonical_origins"](spark, odd_dir)
    assert ("Exchange" in get_physical_plan(origins_df)) == shuffles_rows
    assert_same_rows(
        origins_df.toArrow(), run_duckdb_sql(load_spec("canonical_origins"), odd_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "percent_rates_to_fractions",
        "winsorize_and_log",
        "standardize_measures",
        "one_hot_categories",
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_composition", {"category_root_name", "product_id"}),
    ],
)
def test_products_are_scanned_once_with_column_pruning(
    spark, small_dir, session_setting, name, columns
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    read_schemas = re.findall(
        r"raw_products.*ReadSchema: struct<(.*)>",
        get_physical_plan(JOBS[name](spark, small_dir)),
    )
    assert [set(re.findall(r"(\w+):", schema)) for schema in read_schemas] == [columns]


@pytest.mark.parametrize(
    ("rows_per_group", "is_dealt_out"), [(100_000, True), (500, False)]
)
def test_repartitions_only_when_scan_parallelism_is_low(
    spark, tmp_path, session_setting, rows_per_group, is_dealt_out
):
    session_setting("spark.sql.files.openCostInBytes", "1")
    pq.write_table(
        pa.table({"row_id": range(100_000)}),
        tmp_path / "rows.parquet",
        row_group_size=rows_per_group,
    )
    assert (
        "Exchange"
        in get_physical_plan(repartition_if_needed(spark.read.parquet(str(tmp_path))))
    ) == is_dealt_out
