"""Tests for encoders, scalers and imputers that are fitted on one DataFrame and applied to another without refitting."""

import math
from dataclasses import asdict

import numpy as np

from shoplens.operators import encoding
from shoplens.operators.encoding import MultiLabelEncoder, OneHotEncoder
from shoplens.operators.filling import TextImputer
from shoplens.operators.scaling import Winsorizer, MinMaxScaler, Standardizer
from shoplens.plans.preparation.conforming import conform_test_table
from tests.support import create_df, create_indexed_df, collect_sorted

CATEGORY_LEVELS = ["A", "B.c `d`", "b.c `d`", "Ｚ", "😀"]


def test_one_hot_flags_decode_to_original_levels(spark):
    df = create_df(
        spark, "row_id int, kind string", *enumerate([*CATEGORY_LEVELS, None, "unseen"])
    )
    encoder = OneHotEncoder.fit(df.where("row_id < 6"), "kind")
    encoded_df = encoding.unpack_flags(
        df.select("row_id", encoder.flags().alias("flags")), "flags", encoder.flag_names
    )
    decoded = collect_sorted(
        encoding.decode_flags(encoded_df, "kind_", "kind", baseline="none")
    )
    assert encoder.levels == CATEGORY_LEVELS
    assert [row[1:] for row in decoded] == [
        ("none", 0),
        *((level, 1) for level in CATEGORY_LEVELS[1:]),
        *[("none", 0)] * 2,
    ]


def test_single_level_produces_no_flags(spark):
    df = create_df(spark, "kind string", ("A",))
    encoder = OneHotEncoder.fit(df, "kind")
    assert collect_sorted(df.select(encoder.flags(), encoder.flag_name())) == [
        ([], None)
    ]


def test_label_with_exactly_two_percent_frequency_is_grouped_as_other(spark):
    labels = (
        [["common", "rare", "Other"]] * 2
        + [["common", "common"], None]
        + [["Other"]] * 96
    )
    df = create_df(spark, "row_id int, labels array<string>", *enumerate(labels))
    encoder = MultiLabelEncoder.fit(df, "labels", pooled=["Other"])
    assert encoder.shares == {"Other": 0.98, "common": 0.03, "rare": 0.02}
    encoded = collect_sorted(df.select("row_id", encoder.flags(), encoder.others()))
    assert encoded[1:5] == [(1, [1], 2), (2, [1], 0), (3, [0], 0), (4, [0], 1)]


def test_column_names_are_deduplicated_case_insensitively():
    assert encoding.deduplicate_column_names(["a", "A", "a (2)", "b"]) == [
        "a",
        "A (3)",
        "a (2)",
        "b",
    ]


def test_find_binary_columns_accepts_only_zeros_and_ones(spark):
    df = create_indexed_df(
        spark, flag=[0, 1], ones=[1, 1], gap=[1, math.nan], half=[0, 0.5]
    )
    assert encoding.binary_columns(df, ["flag", "ones", "gap", "half"]) == [
        "flag",
        "ones",
    ]


def test_conform_test_table_adds_missing_indicator_columns_as_zeros(spark, out, caplog):
    train_df = create_df(
        spark, "row_id int, Japan int, `St. Lucia` int", (1, 1, 0), (2, 1, 1)
    )
    test_df = create_df(spark, "row_id int, Japan int, Peru int", (3, 1, 1))
    column_summary = collect_sorted(conform_test_table(train_df, test_df, out))
    assert column_summary == [
        ("Japan", "shared", 2, 1, 1),
        ("Peru", "extra", 0, 1, 1),
        ("St. Lucia", "added", 1, 0, 1),
    ]
    assert collect_sorted(out.read("conformed_test")) == [(3, 1, 1, 0)]
    assert "Added 1 absent columns" in caplog.text


def test_saved_scalers_transform_values_outside_fitted_range(spark, out):
    train_df = create_indexed_df(spark, x=np.arange(101), flat=np.full(101, 0.1))
    test_df = create_indexed_df(
        spark, x=[-50, 200, math.nan], flat=[1.1, 0.1, math.nan]
    )
    stddev = np.arange(101).std()
    expected = {
        Winsorizer: [(0, 1, 0.1), (1, 99, 0.1), (2, math.nan, math.nan)],
        MinMaxScaler: [(0, -0.5, 1), (1, 2, 0), (2, 0, -0.1)],
        Standardizer: [
            (0, -100 / stddev, 0),
            (1, 150 / stddev, 0),
            (2, math.nan, math.nan),
        ],
    }
    for scaler_cls, expected_rows in expected.items():
        out.report("step", asdict(scaler_cls.fit(train_df, ["x", "flat"])))
        np.testing.assert_allclose(
            np.array(
                collect_sorted(
                    scaler_cls(**out.read_report("step")).transform(test_df)
                ),
                float,
            ),
            expected_rows,
        )


def test_text_imputer_fills_nulls_from_store_lookup_and_most_frequent_status(spark):
    schema = "row_id int, store_id int, store_name string, return_rate double, return_rate_status string"
    train_df = create_df(
        spark,
        schema,
        (2, 1, "next", 0.1, "poor"),
        (1, 1, "first", 0.1, "good"),
        (3, None, "x", 0.1, None),
    )
    test_df = create_df(
        spark,
        schema,
        (4, 1, None, 0.2, None),
        (5, None, None, None, None),
        (6, 1, "", 0.2, ""),
    )
    imputed_df = (
        TextImputer.fit(train_df).transform(test_df).drop("store_id", "return_rate")
    )
    assert collect_sorted(imputed_df) == [
        (4, "first", "good"),
        (5, "Unknown", "Unknown"),
        (6, "", ""),
    ]
