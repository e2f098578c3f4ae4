"""Test quantiles, ranks and splits against sort-based reference results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import ranks
from shoplens.operators.profile import SKETCH_QUANTILES, profile_with_sketches
from shoplens.operators.quantiles import compute_column_quantiles
from shoplens.operators.ranks import compute_centred_ranks, compute_group_quantiles
from shoplens.operators.splitting import assign_equal_splits, with_split
from tests.support import create_indexed_df, get_physical_plan, collect_sorted

NUM_ROWS = 6000
QUANTILE_PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.99, 1)


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "long_tail": rng.lognormal(10, 3, NUM_ROWS) * rng.choice([-1, 1], NUM_ROWS),
        "crowded": 1e9 + rng.random(NUM_ROWS) * 1e-3,
        "ties": np.where(rng.random(NUM_ROWS) < 0.4, 0, rng.integers(0, 50, NUM_ROWS)),
        "gaps": np.where(rng.random(NUM_ROWS) < 0.9, np.nan, rng.normal(size=NUM_ROWS)),
    }


def test_column_quantiles_are_exact(spark, columns):
    actual = compute_column_quantiles(
        create_indexed_df(spark, **columns, blank=np.full(NUM_ROWS, np.nan)),
        [*columns, "blank"],
        QUANTILE_PROBABILITIES,
    )
    assert list(actual) == list(columns)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, QUANTILE_PROBABILITIES), rel=1e-12
        )
    assert actual["crowded"] == pytest.approx(
        np.quantile(columns["crowded"], QUANTILE_PROBABILITIES), rel=0, abs=2e-7
    )


def test_sketches_stay_within_error_bounds(spark, columns):
    for row in profile_with_sketches(
        create_indexed_df(spark, **columns), list(columns)
    ).collect():
        values = np.sort(pd.Series(columns[row.column_name]).dropna())
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05)
        for name, probability in SKETCH_QUANTILES.items():
            min_rank = values.searchsorted(row[name]) + 1
            max_rank = values.searchsorted(row[name], "right")
            assert (
                min_rank <= max_rank
                and min_rank - 1 <= (probability + 0.001) * row.n
                and max_rank + 1 >= (probability - 0.001) * row.n
            )


def test_group_quantiles_handle_skewed_groups(spark, columns):
    df = create_indexed_df(spark, key=columns["ties"], value=columns["long_tail"])
    quantiles_df = compute_group_quantiles(
        df, ["key"], "value", {"low": 0.25, "middle": 0.5}
    )
    groups = pd.Series(columns["long_tail"]).groupby(columns["ties"])
    expected = [
        (key, len(values), *values.quantile([0.25, 0.5])) for key, values in groups
    ]
    np.testing.assert_allclose(collect_sorted(quantiles_df), expected)
    assert "SinglePartition" not in get_physical_plan(quantiles_df)


def test_ranks_are_correct_when_group_spans_multiple_partitions(
    spark, columns, session_setting, monkeypatch
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ranks, "VALUES_PER_SLICE", 4)
    counts_df = (
        create_indexed_df(spark, key=np.full(NUM_ROWS, np.nan), value=columns["ties"])
        .groupBy("key", "value")
        .count()
    )
    ranks_df = compute_centred_ranks(
        counts_df.withColumnRenamed("count", "n"), ["key"]
    ).select("value", "rank")
    expected = pd.Series(columns["ties"]).rank() - (NUM_ROWS + 1) / 2
    assert dict(ranks_df.collect()) == dict(zip(columns["ties"], expected, strict=True))


@pytest.mark.parametrize("rows", [0, 1, 2, 15, 5001])
def test_splits_have_exact_sizes(spark, rows):
    sizes = Counter(
        row.split
        for row in with_split(
            spark.range(rows).toDF("row_id"), validation_share=0.2
        ).collect()
    )
    test_size = math.ceil(rows / 5)
    validation_size = math.ceil((rows - test_size) / 5)
    assert sizes == Counter(
        test=test_size,
        validation=validation_size,
        train=rows - test_size - validation_size,
    )


def test_split_depends_on_seed_but_not_on_id_order_or_partitioning(spark):
    df = spark.range(NUM_ROWS).toDF("row_id")
    assignments = collect_sorted(with_split(df))
    assert (
        collect_sorted(with_split(df.orderBy(F.desc("row_id")).repartition(5)))
        == assignments
    )
    assert collect_sorted(with_split(df, seed=43)) != assignments
    test_rows_per_bucket = Counter(
        row_id // 1000 for row_id, split in assignments if split == "test"
    )
    assert all(150 < test_rows_per_bucket[bucket] < 250 for bucket in range(6))


def test_equal_splits_assign_remainder_rows_to_first_splits(spark):
    df = spark.range(7).selectExpr("(id - 3) * 3000000000000000000 AS row_id")
    split_df = df.withColumn("part", assign_equal_splits(df, F.col("row_id"), 5))
    assert [split for _, split in collect_sorted(split_df)] == [0, 0, 1, 1, 2, 3, 4]
