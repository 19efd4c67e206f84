"""Sensor network queries: outages, faults, reliability, lineage, activity and humidity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import activity, humidity, sensors
from hazelake.operators.rules import ROW_KEY
from hazelake.queries.rehearsal import DASHBOARD_SCOPE
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot
from hazelake.sources.table import Table


def sensor_outages(
    spark: SparkSession, data_dir: str, clock: datetime = DASHBOARD_SCOPE.clock
) -> DataFrame:
    """Return reporting gaps longer than 12 hours, including ongoing outages."""
    return sensors.find_outages(Snapshot(spark, data_dir).star(), clock)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least six hours in which a sensor reported a constant PM2.5 value."""
    return sensors.stuck_stretches(Snapshot(spark, data_dir).star())


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a sensor read more than twice or less than half its zone median."""
    return sensors.neighbour_outliers(Snapshot(spark, data_dir).star())


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loaded measurements and rejections by rule for each sensor."""
    snapshot = Snapshot(spark, data_dir)
    return sensors.build_reliability_scorecard(
        snapshot.star(), snapshot.read("quarantined_measurements")
    )


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected groups of sensors and locations that share a history."""
    return sensors.station_lineage(Snapshot(spark, data_dir).star())


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per region and day, then estimate daily and seven-day active sensor counts."""
    sketches = Table(
        spark, new_scratch_path(spark, "sketches"), activity.SKETCH_SCHEMA, "local_date"
    )
    sketches.append(activity.build_daily_sketches(Snapshot(spark, data_dir).star()))
    return activity.active_sensors(sketches.read())


def humidity_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each PM2.5 measurement to the humidity at the same location within five minutes."""
    paired = humidity.with_humidity(Snapshot(spark, data_dir).read("feed_readings"))
    return paired.select(
        *ROW_KEY, "location_id", "ts_utc", "value", "humidity_ts", "humidity"
    )


def humidity_effect_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much PM2.5 values increase with humidity for each sensor model."""
    return humidity.humidity_effect(Snapshot(spark, data_dir).read("feed_readings"))
