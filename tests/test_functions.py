"""Boundary value tests for column functions."""

import math
import random
from datetime import date

import pytest

from tests.samples import at, create_df
from wickline.functions import display, labels, numeric, text, times


def evaluate(spark, function, dtype: str, inputs) -> list:
    """Apply a column function to each input (a single argument or a tuple of arguments) and return the results."""
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    columns = [f"x{index}" for index in range(len(rows[0]))]
    input_df = create_df(
        spark, ", ".join(f"{column} {dtype}" for column in columns), rows
    )
    return input_df.select(function(*columns)).toArrow()[0].to_pylist()


CASES = [
    (
        display.format_large_number,
        "double",
        {
            999.0: "$999.00",
            1500.0: "$1.5K",
            999999.0: "$1,000.0K",
            1e6: "$1.00M",
            -2.5e9: "$-2.50B",
            None: "N/A",
        },
    ),
    (
        display.format_large_number,
        "double",
        {1e12: "$1.00T", 1.2345e15: "$1,234.50T", 999.999: "$1,000.00"},
    ),
    (
        display.format_price,
        "double",
        {
            1234.5: "$1,234.50",
            999.999: "$1000.00",
            1.0: "$1.00",
            0.5: "$0.5000",
            -1500.0: "$-1500.0000",
            None: "N/A",
        },
    ),
    (
        display.format_timestamp,
        "timestamp",
        {at("2024-03-10 02:30:09.999"): "2024-03-10 02:30:09", None: "N/A"},
    ),
    (
        labels.sentiment_label,
        "int",
        {
            25: "Extreme Fear",
            26: "Fear",
            45: "Fear",
            46: "Neutral",
            55: "Neutral",
            56: "Greed",
            75: "Greed",
        },
    ),
    (labels.sentiment_label, "int", {76: "Extreme Greed", None: None}),
    (
        labels.rsi_signal,
        "double",
        {29.9: "OVERSOLD", 30.0: "NEUTRAL", 70.0: "NEUTRAL", 70.1: "OVERBOUGHT"},
    ),
    (
        labels.volatility_level,
        "double",
        {0.019: "LOW", 0.02: "MODERATE", 0.05: "MODERATE", 0.051: "HIGH"},
    ),
    (
        labels.volume_status,
        "double",
        {1.5: "NORMAL", 1.51: "ELEVATED", 2.0: "ELEVATED", 2.01: "SPIKE!"},
    ),
    (
        labels.band_signal,
        "double",
        {19.0: "NEAR LOWER", 20.0: "MID RANGE", 81.0: "NEAR UPPER", None: "MID RANGE"},
    ),
    (
        labels.band_position,
        "double",
        {
            (9, 10, 0): 50,
            (25, 20, 10): 150,
            (5, 5, 5): 50,
            (5, None, 1): 50,
            (None, 20, 10): None,
        },
    ),
    (
        labels.change_direction,
        "double",
        {0.0: "positive", None: "positive", -0.1: "negative"},
    ),
    (labels.change_size, "double", {-2.5: 2.5, None: 0}),
    (
        labels.health_tier,
        "double",
        {80.0: "positive", 79.9: "warning", 50.0: "warning", 49.9: "negative"},
    ),
    (text.capitalize, "string", {"usd-COIN two": "Usd-coin two", "é": "É", "": ""}),
    (text.fallback_symbol, "string", {"bitcoin": "BIT", "ab": "AB"}),
    (
        numeric.relative_change,
        "double",
        {
            (15, 10): 0.5,
            (5, 0): math.inf,
            (-5, 0): -math.inf,
            (0, 0): None,
            (None, 0): None,
            (1, None): None,
        },
    ),
    (numeric.finite, "double", {1.0: 1.0, -math.inf: None, math.nan: None}),
    (
        times.utc_date,
        "timestamp",
        {
            at("2024-03-01 00:00"): date(2024, 3, 1),
            at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        },
    ),
    (
        times.elapsed_seconds,
        "timestamp",
        {(at("2024-03-01 00:00"), at("2024-03-01 00:01:00.000250")): 60.00025},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_boundary_values(spark, function, kind, expected):
    assert evaluate(spark, function, kind, expected) == list(expected.values())


def test_to_numbers_parses_only_decimal_strings(spark):
    inputs = [
        ["1.50", "-2e3", ".5"],
        ["", None, "1-", "7"],
        ["1", "NaN"],
        ["1d"],
        ["0x1p3"],
    ]
    expected = [[1.5, -2000, 0.5], [None, None, None, 7], None, None, None]
    assert evaluate(spark, numeric.to_numbers, "array<string>", inputs) == expected


@pytest.mark.parametrize("decimals", range(7))
def test_format_decimal_rounds_using_exact_binary_value(spark, decimals):
    rng = random.Random(decimals)
    prefixes = [
        rng.randrange(-(10**num_digits), 10**num_digits)
        for num_digits in range(9)
        for _ in range(300)
    ]
    near_ties = [float(f"{prefix}5e-{decimals + 1}") for prefix in prefixes]
    values = near_ties + [rng.uniform(-1e6, 1e6) for _ in range(500)] + [0.0, -1e-9]
    formatted = evaluate(
        spark,
        lambda column: display.format_decimal(column, decimals, grouped=True),
        "double",
        values,
    )
    assert formatted == [f"{value:,.{decimals}f}" for value in values]
