from __future__ import annotations

import math

import pytest

from platequant.functions import labels, ratios, rounding, text
from tests.builders import frame

TEST_CASES = [
    (
        ratios.finite,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    (ratios.clamp_positive, "double", {2.0: 2.0, -1.0: 0.0, None: None}),
    (ratios.to_is, "double", {100.0: 89.0, None: None}),
    (
        rounding.round4,
        "double",
        {0.00015: 0.0001, 0.00025: 0.0002, 1.23456: 1.2346, None: None},
    ),
    (
        rounding.round_copies,
        "double",
        {2.5: 2, 3.5: 4, -0.5: 0, 2.0**63: None, -(2.0**63): -(2**63), -1e30: None},
    ),
    (rounding.truncate_copies, "double", {6.75: 6, -6.75: -6, 1e30: None, None: None}),
    (labels.low_droplets, "bigint", {11999: "11999", 0: "0", 12000: ".", None: "."}),
    (
        text.parse_number,
        "string",
        {" 1.5 ": 1.5, "-.5e1": -5.0, "7.": 7.0, "No Call": None, "": None, None: None},
    ),
    (
        text.parse_number,
        "string",
        dict.fromkeys(["inf", "NaN", "1e999", "1d", "0x1p3", "1,5", "1_0", "#DIV/0!"]),
    ),
    (
        text.parse_count,
        "string",
        {"15000.0": 15000, " 12 ": 12, "1.5e4": 15000, str(2**62 + 1): 2**62 + 1},
    ),
    (text.parse_count, "string", dict.fromkeys(["12.5", "1e30", "many"])),
    (
        text.number_cell,
        "double",
        {0.0002: "0.0002", -0.000125: "-0.000125", 0.0001: "0.0001"},
    ),
    (text.number_cell, "double", {0.001: "0.001", 1e-14: "1.0E-14", None: ""}),
    (
        text.text_cell,
        "string",
        {" a\\b ": " a\\b ", 'a,"b"': '"a,""b"""', "a\rb": '"a\rb"', None: ""},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    TEST_CASES,
    ids=[case[0].__name__ for case in TEST_CASES],
)
def test_unary_column_function_returns_expected_values(spark, function, kind, expected):
    input_df = frame(spark, [(value,) for value in expected], f"x {kind}")
    assert [result for (result,) in input_df.select(function("x")).collect()] == list(
        expected.values()
    )


def test_undefined_ratios(spark):
    input_df = frame(
        spark, [(1, 4), (1, 0), (-1, 0), (0, 0), (1e300, 1e-300)], "t double, r double"
    )
    actual = input_df.select(
        ratios.well_ratio("t", "r"), ratios.ratio_status("t", "r")
    ).collect()
    assert list(map(tuple, actual)) == [
        (0.25, "OK"),
        (0, "ND"),
        (0, "ND"),
        (0, "UNDEFINED"),
        (0, "OK"),
    ]
