"""Test dashboard and run reports on small inputs against hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from hazelake import Scope, schemas
from hazelake.analytics import dashboard, exposure, locations, runs, zones
from hazelake.config import DAY, HOUR, WEEK
from tests.builders import (
    AS_OF,
    make_fact,
    make_df,
    location,
    make_measurement,
    minutes,
    make_star,
    values,
)

SCOPE = Scope(AS_OF)
ONE_MICROSECOND = timedelta(microseconds=1)
# End of DST in Paris: local time falls back from 03:00 to 02:00.
DST_TRANSITION = datetime(2026, 10, 25, 1)


def test_grid_cells_weight_locations_equally_and_include_lower_bounds(spark):
    points = [("48.8", "2.3"), ("48.899999", "2.39"), ("48.9", "2.3")]
    location_rows = [location(key, *point) for key, point in enumerate(points, 1)]
    star = make_star(
        spark,
        [*3 * [make_fact(10)], make_fact(20.05, place=2), make_fact(7, place=3)],
        location_rows,
    )
    assert values(dashboard.grid_means(star, SCOPE)) == [
        (488, 23, 2, 15.05),
        (489, 23, 1, 7.0),
    ]


def test_heat_map_merges_repeated_dst_hour_and_covers_seven_calendar_days(spark):
    facts = [
        make_fact(10, DST_TRANSITION - minutes(30)),
        make_fact(20.1, DST_TRANSITION + minutes(30)),
        make_fact(5, datetime(2026, 10, 18, 22)),
        make_fact(99, datetime(2026, 10, 18, 22) - ONE_MICROSECOND),
        make_fact(99, datetime(2026, 10, 26, 0, 10)),
    ]
    pivot_df = dashboard.hour_day_pivot(
        make_star(spark, facts), Scope(datetime(2026, 10, 25, 23, 30))
    )
    assert values(pivot_df) == [
        (0, *6 * [None], 5.0),
        (1, *7 * [None]),
        (2, 15.1, *6 * [None]),
    ]


def test_air_summary_uses_daily_window_for_kpis_and_weekly_window_for_best_hour(spark):
    facts = [
        make_fact(15, AS_OF - DAY),
        make_fact(15.000001, AS_OF + HOUR, place=2),
        make_fact(30, AS_OF, place=2),
        make_fact(99, AS_OF - DAY - ONE_MICROSECOND, place=3),
        make_fact(1, AS_OF - 3 * DAY - 5 * HOUR, place=3),
        make_fact(0, AS_OF - WEEK - HOUR, place=3),
    ]
    summary_df = dashboard.air_summary(make_star(spark, facts), SCOPE)
    assert values(summary_df) == [(20.0, 66.7, 2, AS_OF + HOUR, 6, 15)]


def test_best_slot_has_lowest_unrounded_mean_with_ties_broken_by_earliest_hour(spark):
    levels_by_offset = {-1: 15.04, 1: 15.01, 2: 15.01, 3: 15.05, 4: 30.05}
    facts = [
        make_fact(level, AS_OF - DAY + hours * HOUR)
        for hours, level in levels_by_offset.items()
    ]
    star = make_star(
        spark,
        [
            *facts,
            make_fact(30, AS_OF - WEEK),
            make_fact(0, AS_OF - WEEK - ONE_MICROSECOND),
        ],
    )
    expected = [
        (10, 15.0, "good", False),
        (11, 30.0, "moderate", False),
        (12, 15.0, "good", True),
        (13, 15.0, "good", False),
        (14, 15.1, "moderate", False),
        (15, 30.1, "poor", False),
    ]
    empty_slots = [(hour, None, None, False) for hour in range(24)]
    assert (
        values(dashboard.hour_slots(star, SCOPE))
        == empty_slots[:10] + expected + empty_slots[16:]
    )
    assert values(dashboard.hourly_profile(star, SCOPE)) == [
        slot[:2] for slot in expected
    ]


def test_kpi_history_includes_each_fact_in_next_24_hourly_windows(spark):
    start = datetime(2026, 7, 7, 9)
    facts = [
        make_fact(10, start),
        make_fact(20, start + 2 * HOUR),
        make_fact(30, start + 2 * HOUR, place=2),
    ]
    expected_kpis = (
        2 * [(10.0, 0.0, 1, 11)]
        + 22 * [(20.0, 66.7, 2, 11)]
        + 2 * [(25.0, 100.0, 2, 13)]
    )
    assert values(exposure.kpi_history(make_star(spark, facts), SCOPE)) == [
        (start + hours * HOUR, *row) for hours, row in enumerate(expected_kpis, 1)
    ]


def test_exceedance_share_uses_per_pollutant_guideline_and_local_date(spark):
    facts = [
        make_fact(999, pollutant="P0"),
        make_fact(45, pollutant="P1"),
        make_fact(46, place=2, pollutant="P1"),
    ]
    facts += [make_fact(16, datetime(2026, 7, 7, 22)), make_fact(99, place=3)]
    star = make_star(spark, facts, [location(1), location(2), location(3, indoor=True)])
    assert values(exposure.exceedance_share(star)) == [
        ("P0", AS_OF.date(), 1, 0, 0.0, 1),
        ("P1", AS_OF.date(), 2, 1, 50.0, 2),
        ("P2", AS_OF.date() + DAY, 1, 1, 100.0, 1),
    ]


@pytest.mark.parametrize(
    "code, limit, point",
    [
        ("P2", 15, ("moderate", False, 0.75)),
        ("P1", 45, ("good", True, 0.25)),
        ("P0", None, (None, None, None)),
    ],
)
def test_level_is_classified_using_pollutant_specific_limit(spark, code, limit, point):
    star = make_star(spark, [make_fact(30, pollutant=code)])
    scope = Scope(AS_OF, code)
    assert values(dashboard.air_summary(star, scope), "who_limit") == [limit]
    assert values(dashboard.map_layer(star, scope), "band", "within_limit", "heat") == [
        point
    ]
    assert values(zones.zone_hour_ranking(star, scope), "avoid") == [
        limit and limit < 30
    ]


def test_run_ranking_breaks_timestamp_ties_by_run_id(spark):
    entries = [(f"run {number:02}", "job", AS_OF) for number in range(12)]
    log_df = make_df(
        spark, schemas.INGESTION_LOG, [*entries, ("a", "job", AS_OF + ONE_MICROSECOND)]
    )
    assert values(runs.recent_runs(log_df), "run_id") == [
        "a",
        *(entry[0] for entry in entries[3:]),
    ]

    run_times = {"z": AS_OF - ONE_MICROSECOND, "a": AS_OF, "b": AS_OF}
    rows = [
        (run_id, rule, "job", 4, 1, 75.0, None, timestamp)
        for run_id, timestamp in run_times.items()
        for rule in ("freshness", "accuracy")
    ]
    latest_df = runs.latest_run_quality(make_df(spark, schemas.QUALITY_LOG, rows))
    assert values(latest_df, "run_id", "rule") == [
        ("b", "accuracy"),
        ("b", "freshness"),
    ]


def test_location_change_reverted_within_an_hour_creates_three_versions(spark):
    latitude_by_minute = {0: 48.1, 10: 48.2, 20: 48.1, 70: 48.1, 3000: 48.1}
    rows = [
        make_measurement(-n, at=AS_OF + minutes(n), latitude=lat)
        for n, lat in latitude_by_minute.items()
    ]
    versions_df = locations.history(make_df(spark, schemas.MEASUREMENT, rows))
    assert values(versions_df, "version", "latitude", "valid_from", "valid_until") == [
        (1, Decimal("48.1"), AS_OF, AS_OF + minutes(10)),
        (2, Decimal("48.2"), AS_OF + minutes(10), AS_OF + minutes(20)),
        (3, Decimal("48.1"), AS_OF + minutes(20), None),
    ]
