"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from hazelake.analytics.exposure import value_percentiles
from hazelake.queries import air, sensors
from hazelake.queries.sql import statement
from tests.builders import make_fact, make_star, values
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample", "hostile"])
def snapshot(request, data_dir, hostile_dir) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else hostile_dir


def query_grouped_values(snapshot_dir: str, query_name: str) -> dict:
    return {
        row[:-1]: row[-1]
        for row in connect_duckdb(snapshot_dir).sql(statement(query_name)).fetchall()
    }


def test_percentile_rank_error_is_within_one_percent(spark, snapshot):
    exact = query_grouped_values(snapshot, "sorted_outdoor_values")
    rows = air.approx_value_percentiles(spark, snapshot).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        sorted_values = exact[row[:2]]
        assert row.n_facts == len(sorted_values) and row.p50 <= row.p90 <= row.p98
        for percentile in (50, 90, 98):
            estimate = row[f"p{percentile}"]
            lower_rank = bisect_left(sorted_values, estimate)
            upper_rank = bisect_right(sorted_values, estimate)
            assert lower_rank < upper_rank
            assert 100 * lower_rank <= (percentile + 1) * len(sorted_values)
            assert 100 * upper_rank >= (percentile - 1) * len(sorted_values)


def test_percentiles_preserve_precision_across_decimal_range(spark):
    stored_values = [
        Decimal(text)
        for text in ("-0.000001", "123456789012.345678", "999999999999.999999")
    ]
    star = make_star(
        spark,
        [
            make_fact(value, place=location_key)
            for location_key, value in enumerate(stored_values)
        ],
    )
    assert values(value_percentiles(star), "p50", "p98") == [
        (value, value) for value in stored_values
    ]


def test_active_sensor_estimates_are_within_five_percent(spark, snapshot):
    exact = query_grouped_values(snapshot, "regional_sensors")
    rows = sensors.approx_active_sensors(spark, snapshot).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact)
    for row in rows:
        trailing_week_keys = [
            sensor_keys
            for (*region, day), sensor_keys in exact.items()
            if tuple(region) == row[:2] and 0 <= (row.local_date - day).days < 7
        ]
        assert row.n_facts == len(exact[row[:3]])
        assert row.sensors_day == pytest.approx(
            len(set(exact[row[:3]])), rel=0.05, abs=2
        )
        assert row.sensors_7d == pytest.approx(
            len(set().union(*trailing_week_keys)), rel=0.05, abs=2
        )
