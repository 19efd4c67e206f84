"""Tests for the five data quality rules and the quality gate, on normal and oversized runs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, when

from hazelake import Snapshot, Thresholds, schemas
from hazelake.analytics.thresholds import analyze_sensitivity
from hazelake.operators import rules, run_groups
from hazelake.operators.decoding import with_run_date
from hazelake.operators.normalize import normalize
from hazelake.operators.run_groups import MAX_READINGS_PER_TASK
from tests.builders import AS_OF, make_feed, make_df, minutes, make_reading, run, values

ONE_SECOND = minutes(1 / 60)

# The rows of a single run, in feed order. Each tuple holds the measurement ID, sensor ID,
# pollutant code, raw value, field overrides and expected reject reasons.
EDGE_CASES = [
    (1, 1, "P1", "20", {}, None),
    (2, 1, "P2", "10", {}, None),
    (3, 2, "P2", "0", {}, None),
    (4, 3, "P2", "999", {}, None),
    (5, 4, "P2", "999.9", {}, "accuracy"),
    (6, 5, "P2", "-1", {}, "accuracy"),
    (7, 6, "P2", "abc", {}, "accuracy"),
    (8, 7, "P2", "", {}, "completeness"),
    (9, 8, "P2", "nan", {}, "accuracy"),
    (10, 9, "P2", "5", {"latitude": "0", "longitude": "0"}, "accuracy"),
    (11, 10, "P2", "5", {"latitude": "0"}, None),
    (12, 11, "P2", "5", {"latitude": "90.1"}, "accuracy"),
    (13, 12, "P2", "5", {"at": None}, "completeness"),
    (14, 13, "P2", "5", {"at": AS_OF + minutes(5)}, None),
    (15, 14, "P2", "5", {"at": AS_OF + minutes(5) + ONE_SECOND}, "consistency"),
    (16, 15, "P2", "5", {"at": AS_OF - minutes(60)}, None),
    (17, 16, "P2", "5", {"at": AS_OF - minutes(60) - ONE_SECOND}, "freshness"),
    # A row rejected by another rule is still paired for the consistency check. PM1 is never paired.
    (18, 17, "P1", "5", {}, "consistency"),
    (19, 17, "P2", "999.9", {}, "accuracy,consistency"),
    (20, 17, "P0", "50", {}, None),
    # The consistency check pairs the last row of each pollutant, but uniqueness keeps the first.
    (21, 18, "P1", "10", {}, None),
    (22, 18, "P2", "20", {}, None),
    (23, 18, "P2", "5", {}, "uniqueness"),
    # A repeated ID is flagged as a duplicate even if its first occurrence is invalid.
    (5, 19, "P2", "5", {}, "uniqueness"),
    # Rows with null sensor IDs are paired, but null measurement IDs do not count as duplicates.
    (25, None, "P1", "1", {}, "completeness,consistency"),
    (26, None, "P2", "2", {}, "completeness,consistency"),
    (None, 20, "P1", "7", {}, "completeness"),
    (None, 20, "P2", "7", {}, "completeness"),
]


def check(spark, readings, thresholds=Thresholds(), first_pos=0):
    feed_df = make_feed(spark, *readings).withColumn(
        "record_pos", col("record_pos") + first_pos
    )
    return rules.validate(
        normalize(feed_df), make_df(spark, schemas.RUN, [run()]), thresholds
    )


def get_reject_reasons(validated_df) -> list:
    return [
        reason for _, reason in values(validated_df, "record_pos", "reject_reasons")
    ]


def build_edge_case_readings() -> list[dict]:
    return [
        make_reading((measurement_id, code, value), sensor_id=sensor_id, **overrides)
        for measurement_id, sensor_id, code, value, overrides, _ in EDGE_CASES
    ]


@pytest.mark.parametrize(
    "first_pos", [0, MAX_READINGS_PER_TASK - 19], ids=["usual", "oversized"]
)
def test_edge_cases(spark, first_pos):
    validated_df = check(spark, build_edge_case_readings(), first_pos=first_pos)
    assert get_reject_reasons(validated_df) == [case[-1] for case in EDGE_CASES]


@pytest.mark.parametrize(
    "max_broadcast", [1000, 0], ids=["runs broadcast", "runs joined"]
)
def test_mixing_oversized_and_normal_runs_preserves_reject_reasons(
    spark, hostile_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr(
        "hazelake.operators.run_groups._MAX_BROADCAST_RUNS", max_broadcast
    )
    snapshot = Snapshot(spark, hostile_dir)
    runs_df = with_run_date(snapshot.read("feed_runs"))
    readings_df = snapshot.read("feed_readings")
    scale_factor = when(F.length("run_id") > 4, MAX_READINGS_PER_TASK).otherwise(1)
    scaled_positions = {"record_pos": col("record_pos") * scale_factor}
    mixed_df = rules.validate(
        normalize(readings_df.withColumns(scaled_positions).repartition(5)), runs_df
    )
    expected_df = rules.validate(normalize(readings_df), runs_df).withColumns(
        scaled_positions
    )
    result_cols = (*rules.ROW_KEY, "reject_reasons")
    assert values(mixed_df, *result_cols) == values(expected_df, *result_cols)


def test_run_with_few_readings_but_large_arrays_is_treated_as_oversized(spark):
    max_entries = (
        run_groups.TYPICAL_ENTRIES_PER_READING + run_groups.MAX_EXCESS_ENTRIES_PER_TASK
    )
    array_lengths = {"fits": max_entries, "long": max_entries + 1}
    at_limit_df, oversized_df = (
        make_feed(spark, make_reading((1, "P2", "5")), run_id=run_id).withColumn(
            "sensordatavalues", array_repeat(col("sensordatavalues")[0], length)
        )
        for run_id, length in array_lengths.items()
    )
    measurements_df = normalize(at_limit_df.union(oversized_df))
    assert values(run_groups.find_oversized_runs(measurements_df), "run_id") == ["long"]
    validated_df = rules.validate(
        measurements_df, make_df(spark, schemas.RUN, map(run, array_lengths))
    )
    assert values(validated_df.groupBy("run_id", "reject_reasons").count()) == [
        ("fits", "uniqueness", max_entries - 1),
        ("fits", None, 1),
        ("long", "uniqueness", max_entries),
        ("long", None, 1),
    ]


def test_nan_passes_consistency_and_coordinate_checks(spark):
    readings = [
        make_reading((1, "P1", "5"), latitude="nan"),
        make_reading((2, "P2", "nan")),
        make_reading((3, "P1", "nan"), sensor_id=2),
        make_reading((4, "P2", "5"), sensor_id=2),
    ]
    assert get_reject_reasons(check(spark, readings)) == [
        None,
        "accuracy",
        "accuracy",
        None,
    ]


def test_thresholds_are_configurable(spark):
    strict_thresholds = Thresholds(
        max_value=1, max_age=minutes(4), future_tolerance=minutes(0)
    )
    readings = [
        make_reading((1, "P2", "2")),
        make_reading((2, "P2", "1"), at=AS_OF + ONE_SECOND),
    ]
    assert get_reject_reasons(check(spark, readings, strict_thresholds)) == [
        "accuracy,freshness",
        "consistency",
    ]


def test_default_sensitivity_analysis_finds_relaxed_thresholds_that_pass_run(spark):
    readings = [
        make_reading((1, "P2", "5")),
        make_reading((2, "P2", "1500"), sensor_id=2),
        make_reading((3, "P2", "5"), sensor_id=3, at=AS_OF - minutes(180)),
    ]
    sensitivity_df = analyze_sensitivity(
        normalize(make_feed(spark, *readings)), make_df(spark, schemas.RUN, [run()])
    )
    passing_df = sensitivity_df.filter("n_runs_passed = 1")
    assert values(
        passing_df, "max_value", "max_age_minutes", "min_pass_rate", "n_admitted"
    ) == [
        (999, 60, 25, 1),
        (999, 1440, 50, 2),
        (2000, 60, 50, 2),
    ]
