"""Tests for column expressions."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from indexloom.functions import dates, finance, names, numeric
from tests.support import make_df


def evaluate(spark, expression, data_type, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_finite_converts_nan_and_infinities_to_null(spark):
    inputs = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numeric.finite, "double", inputs) == [
        1.5,
        0,
        None,
        None,
        None,
        None,
    ]


def test_whole_volume_truncates_toward_zero(spark):
    inputs = [1.9, -1.9, None, 3e10, 1e300]
    assert evaluate(spark, numeric.whole_volume, "double", inputs) == [
        1,
        -1,
        0,
        3 * 10**10,
        0,
    ]


@pytest.mark.parametrize("places", [2, 4, 5, 6])
def test_rounding_matches_decimal_arithmetic(spark, places):
    rng = np.random.default_rng(places)
    unscaled = [
        int(n)
        for size in (2, 5, 9, 14)
        for n in rng.integers(-(10**size), 10**size, 2000)
    ]
    decimals = [Decimal(n).scaleb(-places - 1) for n in unscaled]
    expected = [
        float(d.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)) for d in decimals
    ]
    actual = evaluate(
        spark,
        lambda x: numeric.round_half_away(x, places),
        "double",
        map(float, decimals),
    )
    assert actual == expected


def test_rounding_tolerates_floating_point_error_at_midpoints(spark):
    inputs = [
        (10.00 + 10.01) / 2,
        100 * (179.99 - 200) / 200,
        10.0049999,
        -0.001,
        1e300,
        None,
    ]
    actual = evaluate(spark, lambda x: numeric.round_half_away(x, 2), "double", inputs)
    assert actual == [10.01, -10.01, 10.0, 0.0, 1e300, None]
    assert math.copysign(1, actual[3]) == 1


def test_name_to_file_key_round_trip_can_be_lossy(spark):
    inputs = ["S&P 500", "A/B", " lead", "US Power"]
    keys = evaluate(spark, names.key_of_name, "string", inputs)
    assert keys == ["S&P_500", "A_B", "_lead", "US_Power"]
    decoded_names = evaluate(spark, names.name_of_key, "string", keys)
    assert decoded_names == ["S&P 500", "A B", " lead", "US&Power"]


def test_file_key_requires_lowercase_csv_extension(spark):
    inputs = ["a.csv", "a.csv.csv", ".csv", "a.CSV", "a.csv.bak"]
    assert evaluate(spark, names.key_of_file, "string", inputs) == [
        "a",
        "a.csv",
        "",
        None,
        None,
    ]


def test_rsi_signal_is_neutral_at_thresholds(spark):
    actual = evaluate(
        spark, finance.rsi_signal, "double", [70.001, 70.0, 30.0, 29.999, None]
    )
    assert actual == ["Overbought", "Neutral", "Neutral", "Oversold", None]


def test_only_overbought_and_oversold_signals_are_highlighted(spark):
    inputs = ["Overbought", "Oversold", "Neutral", None]
    actual = evaluate(spark, finance.signal_highlight, "string", inputs)
    assert actual == ["red", "green", None, None]


def test_deep_drawdown_threshold_uses_rounded_value(spark):
    actual = evaluate(spark, finance.is_deep, "double", [-10.0, -10.004, -10.005, None])
    assert actual == [False, False, True, False]


@pytest.mark.parametrize(
    ("code", "first_day"),
    [
        ("6M", dt.date(2024, 3, 1)),
        ("1Y", dt.date(2023, 9, 1)),
        ("5Y", dt.date(2019, 9, 1)),
        ("YTD", dt.date(2024, 1, 1)),
        ("1y", None),
    ],
)
def test_period_start_for_month_end_date(spark, code, first_day):
    actual = evaluate(
        spark,
        lambda x: dates.period_start(F.lit(code), x),
        "date",
        [dt.date(2024, 8, 31)],
    )
    assert actual == [first_day]


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(spark):
    actual = evaluate(
        spark, dates.hour_start, "timestamp_ntz", [dt.datetime(2024, 3, 10, 2, 30)]
    )
    assert actual == [dt.datetime(2024, 3, 10, 2)]
