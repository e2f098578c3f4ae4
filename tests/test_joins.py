"""Tests that broadcast and shuffle dimension joins return the same rows and that skewed keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.joins import BROADCAST_THRESHOLD_KEY, Dimension, join_dimension
from tests.support import create_df, get_physical_plan, collect_sorted

NAMES_BY_KEY = {None: "nobody", 1: "hot", 2: "plain", 99: "unused"}
SKEWED_KEYS = [1] * 300 + [None] * 200 + list(range(2, 52))


@pytest.fixture
def facts(spark):
    return create_df(spark, "row_id bigint, key int", *enumerate(SKEWED_KEYS))


@pytest.fixture
def names(spark):
    return create_df(spark, "key int, name string", *NAMES_BY_KEY.items())


@pytest.mark.parametrize("limit", ["1000000", "0"])
def test_broadcast_and_shuffle_joins_return_expected_matches(
    facts, names, session_setting, limit
):
    session_setting(BROADCAST_THRESHOLD_KEY, limit)
    joined_df = Dimension.of(names, ["key"]).attach(
        facts, only=F.col("row_id") != 7, rows_per_lane=20
    )
    assert collect_sorted(joined_df) == [
        (row_id, key, NAMES_BY_KEY.get(key) if row_id != 7 else None)
        for row_id, key in enumerate(SKEWED_KEYS)
    ]


def test_dimension_is_broadcast_only_below_size_threshold(
    facts, names, session_setting
):
    session_setting(BROADCAST_THRESHOLD_KEY, "1000")
    assert "SortMergeJoin" not in get_physical_plan(
        join_dimension(facts, names, ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_dimension(facts, names.withColumn("name", F.repeat("name", 100)), ["key"])
    )


def test_skewed_keys_are_spread_across_partitions(
    facts, names, nothing_is_small, session_setting
):
    session_setting("spark.sql.adaptive.enabled", "false")
    joined_df = Dimension.of(names, ["key"]).attach(facts, rows_per_lane=20)
    partition_counts_df = joined_df.groupBy("name", F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 180
