"""Tests for column functions on hand-picked values. The malformed strings are synthetic test data."""

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions import bins, json_values, keywords, numbers, text
from tests.support import apply_column_function, create_df

NFD_TEXT = unicodedata.normalize("NFD", "Việt Nam")
BIN_EDGES = (0, 10, 20, math.inf)

TEXT_FUNCTION_CASES = {
    numbers.parse_number: {
        " 42 ": 42,
        "1e3": 1000,
        "-.5": -0.5,
        "45000d": None,
        "nan": None,
        "1e999": None,
        "": None,
    },
    numbers.parse_id: {
        "12.0": 12,
        "1e2": 100,
        "12.5": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "x": None,
    },
    numbers.parse_percent: {
        " 7 %": 7,
        "\u00a01.5%": 1.5,
        "%4%": 4,
        "3": 3,
        "1,5%": None,
        "--": None,
        None: None,
    },
    text.nfc: {NFD_TEXT: "Việt Nam", "plain": "plain", "": "", None: None},
    text.normalize_text: {
        NFD_TEXT: "việt nam",
        "A\u00a0(b)\u3000c...d": "a c d",
        "a....b": "a .b",
        "((a) b) (c\n)": "b) (c )",
        None: "",
    },
    text.word_count: {"a\u00a0b\tc\n": 3, " \u3000": 0, "": 0, None: 0},
    text.offer_id: {
        "p?spid=7&x=1": "7",
        "p?xspid=1&spid=2": "1",
        "p?spid=&spid=2": None,
        "p": None,
    },
    keywords.keyword_count: {
        "hot photo sale": 3,
        "hotặng": 1,
        unicodedata.normalize("NFD", "giảm"): 0,
        "": 0,
    },
}
JSON_FUNCTION_CASES = {
    json_values.json_text: {
        '"12"': "12",
        '""': "",
        "12": None,
        "null": None,
        '["a"]': None,
    },
    json_values.json_integer: {
        "12": 12,
        str(2**62 + 1): 2**62 + 1,
        '"12"': None,
        "1.5": None,
        "true": None,
    },
    json_values.json_number: {
        "12": 12,
        "4.7": 4.7,
        "1e3": 1000,
        '"12"': None,
        "true": None,
        "{}": None,
    },
    json_values.json_list_length: {"[]": 0, "[null, {}]": 2, '"ab"': None, "{}": None},
    json_values.is_filled: {
        "null": False,
        "0.00": False,
        "-0e0": False,
        '"null"': True,
        '"[]"': True,
        "[0]": True,
    },
    json_values.json_flag: {
        "null": None,
        "false": 0,
        "0.0": 0,
        '""': 0,
        "[]": 0,
        "{}": 0,
        '" "': 1,
        '"0"': 1,
        "2": 1,
    },
}


@pytest.mark.parametrize("function", TEXT_FUNCTION_CASES)
def test_text_functions_return_expected_values(spark, function):
    assert apply_column_function(
        spark, function, list(TEXT_FUNCTION_CASES[function])
    ) == list(TEXT_FUNCTION_CASES[function].values())


@pytest.mark.parametrize("function", JSON_FUNCTION_CASES)
def test_json_extractors_accept_only_matching_types(spark, function):
    cases = JSON_FUNCTION_CASES[function]
    assert apply_column_function(
        spark, lambda value: function(F.parse_json(value)), list(cases)
    ) == list(cases.values())


def test_parse_json_object_accepts_only_a_single_complete_non_empty_object(spark):
    valid_bodies = ['{"a": 1}', ' \n{ "a": {} } ']
    invalid_bodies = [
        None,
        "",
        "{ }",
        "[]",
        "null",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
    ]
    is_parsed = apply_column_function(
        spark,
        lambda body: json_values.parse_json_object(body).isNotNull(),
        valid_bodies + invalid_bodies,
    )
    assert is_parsed == [True] * len(valid_bodies) + [False] * len(invalid_bodies)


def test_split_list_splits_on_any_given_delimiter(spark):
    texts = ["a / b-c;; d ", " ; "]
    assert apply_column_function(
        spark, lambda value: text.split_list(value, "/,;|"), texts
    ) == [["a", "b-c", "d"], []]
    assert apply_column_function(
        spark, lambda value: text.split_list(value, ",/-"), texts
    ) == [["a", "b", "c;; d"], [";"]]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            lambda value: bins.right_closed_bin(value, BIN_EDGES),
            [None, None, None, 0, 1, 1, 2],
        ),
        (
            lambda value: bins.right_closed_bin(value, BIN_EDGES, include_lowest=True),
            [None, None, 0, 0, 1, 1, 2],
        ),
        (
            lambda value: bins.left_closed_bin(value, BIN_EDGES),
            [None, None, 0, 1, 1, 2, 2],
        ),
        (
            lambda value: bins.equal_width_bin(value, F.lit(0), F.lit(20), 4),
            [None, None, 0, 2, 2, 3, None],
        ),
        (lambda value: numbers.clip_lower(value, 0.0), [None, 0, 0, 10, 10.5, 20, 1e9]),
    ],
)
def test_binning_and_clipping_handle_boundary_and_out_of_range_values(
    spark, function, expected
):
    assert (
        apply_column_function(
            spark, function, [None, -1.0, 0.0, 10.0, 10.5, 20.0, 1e9], "double"
        )
        == expected
    )


def test_non_finite_numbers_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 1e308]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        None,
        None,
        None,
        None,
        1e308,
    ]


def test_correlation_p_values_match_numerical_integration(spark):
    def integrate_tail(r: float, n: int) -> float:
        angles = np.linspace(math.asin(abs(r)), math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    cases = [(0.5, 3), (-0.3, 10), (0.0, 40), (0.9, 50), (0.05, 3000)]
    degenerate_cases = [(1.0, 5), (0.5, 2), (None, 9)]
    df = create_df(spark, "r double, n bigint", *cases, *degenerate_cases)
    p_values = [
        row[0]
        for row in df.select(
            numbers.correlation_p_value(F.col("r"), F.col("n"))
        ).collect()
    ]
    assert p_values[: len(cases)] == pytest.approx(
        [integrate_tail(r, n) / integrate_tail(0, n) for r, n in cases], rel=1e-6, abs=0
    )
    assert p_values[len(cases) :] == [0, None, None]
