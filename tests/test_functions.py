"""Test column expressions against known values and equivalent Python computations."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, struct

from hazelake import Box, Scope, Thresholds
from hazelake.functions import air, arithmetic, filing, geo, parsing, times
from tests.builders import make_df, to_paris_time


def evaluate_column_function(spark, column_fn, schema: str, inputs) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = make_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def parse_or_none(parse, text):
    try:
        return parse(text)
    except (TypeError, ValueError):
        return None


def test_parse_number_matches_python_float(spark):
    texts = ["".join(chars) for chars in product("1_.e-+ ", repeat=5)]
    texts += [
        "nan",
        "-NaN",
        "+inf",
        "-Infinity",
        "infinit",
        "1e999",
        "-0",
        "\t7\n",
        " 7",
    ]
    texts += [
        None,
        "",
        " ",
        "12,5",
        "1d",
        "1f",
        "0x1p3",
        "7\x00",
        "9" * 5000,
        "1_" * 5000 + "1",
    ]
    parsed = evaluate_column_function(spark, parsing.parse_number, "x string", texts)
    assert list(map(repr, parsed)) == [
        repr(parse_or_none(float, text)) for text in texts
    ]


def test_parse_number_rejects_non_ascii_digits(spark):
    assert evaluate_column_function(
        spark, parsing.parse_number, "x string", ["١٢", "１２"]
    ) == [None, None]


def test_parse_timestamp_matches_strptime(spark):
    date_parts = [
        "2026-07-07",
        "2026-7-7",
        "2026-02-30",
        "2024-02-29",
        "26-07-07",
        "0000-01-01",
    ]
    time_parts = [
        "09:02:01",
        "9:2:1",
        "24:00:00",
        "09:60:00",
        "09:02",
        "09:02:01.5",
        "09:02:01Z",
        "",
    ]
    texts = [
        "".join(parts)
        for parts in product(date_parts, [" ", "   ", "T", ""], time_parts)
    ]
    texts += [
        None,
        "",
        " 2026-07-07 09:02:01",
        "2026-07-07 09:02:01\n",
        "9999-12-31 23:59:59",
    ]
    expected = [
        parse_or_none(lambda t: datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), t)
        for t in texts
    ]
    assert (
        evaluate_column_function(spark, parsing.parse_timestamp, "x string", texts)
        == expected
    )


def test_parse_flag_is_false_only_for_null_empty_false_and_zero(spark):
    falsy = [None, "", "false", "0", "-0.0", " 0e5 "]
    truthy = ["1", "true", "False", " ", "nan"]
    flags = evaluate_column_function(
        spark, parsing.parse_flag, "x string", falsy + truthy
    )
    assert flags == [False] * len(falsy) + [True] * len(truthy)


def test_local_time_and_hour_start_across_dst_transitions(spark):
    # The first two dates are DST transitions in Paris; the third is one in the session time zone.
    days = map(
        datetime.fromisoformat, ["2026-03-29", "2026-10-25", "2026-03-08", "1969-01-01"]
    )
    timestamps = [
        day + timedelta(minutes=20 * step) for day in days for step in range(72)
    ]
    to_local_time = partial(times.local_time, zone="Europe/Paris")
    local_times = evaluate_column_function(
        spark, to_local_time, "x timestamp_ntz", timestamps
    )
    assert local_times == [to_paris_time(ts) for ts in timestamps]
    hour_starts = evaluate_column_function(
        spark, times.hour_start, "x timestamp_ntz", timestamps
    )
    assert hour_starts == [ts.replace(minute=0) for ts in timestamps]


def test_sunday_is_weekday_seven(spark):
    def build_calendar_struct(date_col):
        return struct(*times.calendar_attributes(date_col).values())

    actual = evaluate_column_function(
        spark, build_calendar_struct, "x date", [date(2026, 7, 12), date(2026, 7, 13)]
    )
    assert list(map(tuple, actual)) == [
        (20260712, 2026, 7, 12, 7, True),
        (20260713, 2026, 7, 13, 1, False),
    ]


def test_pass_rate_matches_python_float_rounding(spark):
    counts = [
        (passed, checked) for checked in (3, 32, 4000) for passed in range(checked + 1)
    ]
    rates = evaluate_column_function(
        spark, arithmetic.pass_rate, "x long, y long", [*counts, (0, 0)]
    )
    assert rates == [
        round(100.0 * passed / checked, 2) for passed, checked in counts
    ] + [0.0]


def test_ratio_just_below_midpoint_rounds_down(spark):
    operands = [
        (Decimal("49999999.999999"), 10**9),
        (Decimal("-0.05"), 1),
        (Decimal(1), 0),
    ]
    ratios = evaluate_column_function(
        spark, arithmetic.rounded_ratio, "x decimal(28,6), y long", operands
    )
    assert ratios == [0.0, -0.1, None]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**18) + 1, 10**18 - 1), min_size=1, max_size=40))
def test_sums_and_rounded_means_are_exact(spark, unscaled_values):
    amounts = [Decimal(number).scaleb(-6) for number in unscaled_values]
    total = arithmetic.exact_sum(col("x"))
    df = make_df(spark, "x decimal(18,6)", zip(amounts))
    actual = df.agg(total, arithmetic.rounded_ratio(total, count("*"))).first()
    expected_mean = (sum(amounts) / len(amounts)).quantize(
        Decimal("0.1"), ROUND_HALF_UP
    )
    assert tuple(actual) == (sum(amounts), float(expected_mean))


def test_exact_sum_avoids_long_overflow(spark):
    max_value = Decimal("999999999999.999999")
    df = make_df(spark, "x decimal(18,6)", [(max_value,)] * 1000)
    assert df.agg(arithmetic.exact_sum(col("x"))).first()[0] == max_value * 1000


def test_to_coordinate_rounds_shortest_decimal_representation(spark):
    degrees = [48.8500005, -0.0000005, math.nan, math.inf, 1000.0]
    actual = evaluate_column_function(
        spark, arithmetic.to_coordinate, "x double", degrees
    )
    assert actual == [Decimal("48.850001"), Decimal("-0.000001"), None, None, None]


def test_air_band_and_heat_weight(spark):
    levels = [15.0, 15.1, 30.0, 30.1, 41.0, None]
    bands = evaluate_column_function(spark, air.air_band, "x double", levels)
    assert bands == ["good", "moderate", "moderate", "poor", "poor", None]
    assert evaluate_column_function(
        spark, air.heat_weight, "x double", [10.0, 41.0, None]
    ) == [0.25, 1.0, None]


def test_distance_m_returns_great_circle_distance(spark):
    pairs = [(0.0, 179.5, 0.0, -179.5), (30.0, 0.0, -30.0, 180.0)]
    distances_m = evaluate_column_function(
        spark, geo.distance_m, "a double, b double, c double, d double", pairs
    )
    half_circumference = math.pi * geo.EARTH_RADIUS_M
    assert distances_m == pytest.approx([half_circumference / 180, half_circumference])


def test_run_folder_names_are_path_safe_and_unique(spark):
    rng = Random(0)
    run_ids = {"".join(rng.choices("aA:+/.% é", k=4)) for _ in range(500)}
    run_ids |= {"", "x" * 999, "x" * 1000}
    names = evaluate_column_function(spark, filing.run_folder, "x string", run_ids)
    assert len({name.lower() for name in names}) == len(run_ids)
    assert all(len(name) < 200 and name.replace("-", "").isalnum() for name in names)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Thresholds(max_value=math.nan),
        lambda: Thresholds(max_age=timedelta(minutes=-1)),
        lambda: Thresholds(min_pass_rate=101),
        lambda: Box(south=49, north=48, west=1, east=2),
        lambda: Scope(datetime.fromisoformat("2026-07-07T09:00+02:00")),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
