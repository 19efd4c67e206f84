"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from hazelake import Scope
from hazelake.analytics import dashboard
from hazelake.config import DAY
from hazelake.queries import air, audits, ingestion, loading, quality, sensors
from hazelake.session import session_settings
from tests.builders import AS_OF, make_fact, make_star

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan_text: str, table: str) -> list[str]:
    return [
        line for line in plan_text.splitlines() if "FileScan" in line and table in line
    ]


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    "query, table, n_shuffles",
    [
        (ingestion.normalize_readings, "feed_readings", 0),
        (quality.validate_measurements, "feed_readings", 1),
        (quality.quality_report, "feed_readings", 1),
        (air.location_means, "fact_measurement", 1),
        (air.hourly_profile, "fact_measurement", 1),
        (air.hour_day_pivot, "fact_measurement", 2),
        (air.air_summary, "fact_measurement", 2),
        (air.rolling_24h_means, "fact_measurement", 2),
        (sensors.sensor_outages, "fact_measurement", 2),
        (loading.location_drift, "silver_measurements", 1),
        (audits.recent_runs, "ingestion_log", 0),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample, plan, query, table, n_shuffles
):
    plan_text = plan(query(spark, sample))
    assert (len(find_file_scans(plan_text, table)), count_shuffles(plan_text)) == (
        1,
        n_shuffles,
    )
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan_text)


def test_location_means_prunes_partitions_and_columns(spark, lake, plan):
    star = make_star(
        spark, [make_fact(1, AS_OF - days_ago * DAY) for days_ago in range(5)]
    )
    for name in ("fact_measurement", "dim_location", "dim_pollutant"):
        getattr(lake, name).append(getattr(star, name))
    (scan,) = find_file_scans(
        plan(dashboard.location_means(lake.star(), Scope(AS_OF))), "fact_measurement"
    )
    assert re.search(r"PartitionFilters: \[[^]]*date_key#\w+ >= 20260705", scan)
    assert "GreaterThanOrEqual(ts_utc,2026-07-06T09:05)" in scan
    columns = re.findall(r"(\w+):", scan.split("ReadSchema:")[1])
    assert columns == ["location_key", "pollutant_key", "value_ug_m3", "ts_utc"]


def test_facts_are_aggregated_before_joining_large_dimension(spark, sample, plan):
    with session_settings(spark, NO_BROADCAST_CONF):
        _, below_join = plan(air.location_means(spark, sample)).split("SortMergeJoin")
    assert re.search(
        r"HashAggregate\(keys=\[location_key#\w+\], functions=\[partial", below_join
    )


def test_non_broadcast_runs_join_does_not_reshuffle_measurements(spark, sample, plan):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert count_shuffles(plan(quality.validate_measurements(spark, sample))) == 2


def test_rule_prunes_unused_nested_fields(spark, sample, plan):
    (scan,) = find_file_scans(
        plan(quality.rule_accuracy(spark, sample)), "feed_readings"
    )
    assert (
        "location:struct<latitude:string,longitude:string>" in scan
        and "sensor:" not in scan
    )
