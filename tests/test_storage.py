"""Test CSV I/O, output directories, upsert tables and checkpoints, including crash recovery."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.execution import (
    ResultTooLarge,
    collect_bounded,
    materialize,
    get_checkpoint_dir,
)
from shoplens.operators.dedupe import get_latest_rows
from shoplens.sources import upsert_table
from shoplens.sources.csv_files import read_csv
from shoplens.sources.upsert_table import UpsertTable
from tests.support import simulate_partial_write, create_df, collect_sorted

VERSIONED_SCHEMA = "key int, version int"


def test_csv_round_trips_special_values_and_overwrites_on_rerun(spark, out):
    texts = [
        ' a, "b" ',
        "back\\",
        '\\"',
        "two\r\nlines\n",
        "null",
        "#note",
        "\ufeffmark",
        "text",
    ]
    rows = [(2**62 + i, text, 0.1 + i) for i, text in enumerate(texts)]
    schema = "id bigint, text string, value double"
    path = out.path("csv")
    out.write_csv("csv", create_df(spark, schema, (9, "stale", 9.0)))
    out.write_csv(
        "csv", create_df(spark, schema, *rows, (1, "", math.nan), (None, None, None))
    )
    assert collect_sorted(read_csv(spark, path, schema)) == [
        (None, None, None),
        (1, None, None),
        *rows,
    ]


def test_read_csv_error_includes_missing_path(spark, out):
    with pytest.raises(FileNotFoundError, match="no CSV file or folder at .*nowhere"):
        read_csv(spark, out.path("nowhere"), "id bigint")


def test_resume_reuses_complete_table_and_recomputes_partial_write(spark, out):
    out.write("table", spark.range(1))
    assert out.resume("table", lambda: spark.range(2)).count() == 1
    simulate_partial_write(out.path("table"))
    with pytest.raises(FileNotFoundError):
        out.read("table")
    assert out.resume("table", lambda: spark.range(2)).count() == 2


def test_truncated_report_is_treated_as_missing(out):
    out.report("facts", {"origin": "Việt Nam"})
    assert out.read_report("facts") == {"origin": "Việt Nam"}
    Path(out.path("cut.json")).write_text('{"orig')
    assert [out.has_report(name) for name in ("facts", "cut", "absent")] == [
        True,
        False,
        False,
    ]


@pytest.fixture
def table(out) -> UpsertTable:
    return UpsertTable(
        out,
        StructType.fromDDL(VERSIONED_SCHEMA),
        lambda df: get_latest_rows(df, ["key"], ["version"]),
    )


def test_small_upsert_does_not_rewrite_large_table(spark, table):
    table.upsert(create_df(spark, VERSIONED_SCHEMA, *((key, 1) for key in range(5000))))
    table.upsert(create_df(spark, VERSIONED_SCHEMA, (-1, 1), (0, 2), (1, 0)))
    assert collect_sorted(table.read())[:3] == [(-1, 1), (0, 2), (1, 1)]
    assert table.folder.read("0000000002-changes").count() == 3


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(create_df(spark, VERSIONED_SCHEMA, (1, 1)))
    table.upsert(create_df(spark, VERSIONED_SCHEMA, (1, 5)))
    simulate_partial_write(table.folder.path("0000000002-changes"))
    assert collect_sorted(table.read()) == [(1, 1)]
    for version in (3, 2, 3):
        table.upsert(create_df(spark, VERSIONED_SCHEMA, (1, version)))
    assert collect_sorted(table.read()) == [(1, 3)]


def test_expired_snapshots_are_deleted_only_if_written_by_current_run(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PENDING_LOADS", 0)
    table.upsert(create_df(spark, VERSIONED_SCHEMA, (0, 1)))
    next_run_table = UpsertTable(table.folder, table.schema, table.merge)
    for key in range(1, 5):
        next_run_table.upsert(create_df(spark, VERSIONED_SCHEMA, (key, 1)))
    assert sorted(
        int(path.name[:10]) for path in Path(table.folder.root).iterdir()
    ) == [1, 4, 5]
    assert (
        next_run_table.expired_parts() == ["0000000001-snapshot"]
        and next_run_table.read().count() == 5
    )


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    checkpointed_df = materialize(spark.range(3).select(F.rand()))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "levels").num_rows == 3
    with pytest.raises(ResultTooLarge, match="at most 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")
