"""Tests that skewed joins split a hot key across several tasks without losing rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import attach, with_group_aggregates

ROWS, HOT_ROWS = 60_000, 40_000


@pytest.fixture
def skewed(spark, nothing_is_small, session_setting) -> DataFrame:
    """Return rows skewed towards key 0, with the AQE partition size thresholds scaled down to match."""
    session_setting(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 1, id, 0L) AS key", "md5(string(id)) AS text"
    )


def assert_balanced_and_complete(joined: DataFrame) -> None:
    rows = joined.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(rows) == rows.text.nunique() == ROWS
    assert (rows.holders == rows.key.map(lambda key: 1 if key else HOT_ROWS)).all()
    assert rows.task.value_counts().max() <= HOT_ROWS / 3


def test_group_aggregates_split_hot_key(skewed):
    assert_balanced_and_complete(
        with_group_aggregates(skewed, "key", F.count("*").alias("holders"))
    )


def test_attach_large_table_splits_hot_key(skewed):
    assert_balanced_and_complete(
        attach(skewed, F.col("key"), skewed.groupBy("key").count(), "holders")
    )
