"""Queries that replay a table as a stream and return the final state of a live table."""

from pyspark.sql import DataFrame, SparkSession

from hazelake.queries.rehearsal import split_at_time_midpoint
from hazelake.sources.folders import read_parquet_stream
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot
from hazelake.streaming.dedupe import NewMeasurements
from hazelake.streaming.live_table import LiveTable
from hazelake.streaming.means import HourlyMeans, SlidingZoneMeans
from hazelake.streaming.monitors import ExceedanceAlerts, FeedLateness, SensorBoard

_FILES_PER_BATCH = 10_000


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means per location and pollutant, deduplicating redelivered measurements."""
    means = HourlyMeans(spark, new_scratch_path(spark, "live"))
    return _run_stream_with_restart(
        means, Snapshot(spark, data_dir).read("silver_measurements")
    )


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest PM2.5 value, location and air quality band."""
    sensor_status = SensorBoard(spark, new_scratch_path(spark, "live"))
    return _run_stream_with_restart(
        sensor_status, Snapshot(spark, data_dir).read("silver_measurements")
    )


def stream_new_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each measurement that is not yet in the fact table exactly once."""
    snapshot = Snapshot(spark, data_dir)
    new_measurements = NewMeasurements(
        spark, new_scratch_path(spark, "live"), snapshot.read("fact_measurement")
    )
    return _run_stream_with_restart(
        new_measurements, snapshot.read("silver_measurements")
    )


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per outdoor location and episode of PM2.5 above the guideline."""
    silver = Snapshot(spark, data_dir).stream("silver_measurements", _FILES_PER_BATCH)
    return ExceedanceAlerts(spark, new_scratch_path(spark, "live")).catch_up(silver)


def stream_sliding_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean PM2.5 per zone over a 24-hour window that slides hourly."""
    snapshot = Snapshot(spark, data_dir)
    means = SlidingZoneMeans(spark, new_scratch_path(spark, "live"), snapshot.star)
    return means.catch_up(snapshot.stream("fact_measurement", _FILES_PER_BATCH))


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, stale, future-dated and undated raw readings per hour."""
    snapshot = Snapshot(spark, data_dir)
    lateness = FeedLateness(
        spark, new_scratch_path(spark, "live"), snapshot.read("feed_runs")
    )
    return lateness.catch_up(snapshot.stream("feed_readings", _FILES_PER_BATCH))


def _run_stream_with_restart(table: LiveTable, silver: DataFrame) -> DataFrame:
    """Stream the earlier runs, stop, then resume from the checkpoint with the later runs."""
    input_path = new_scratch_path(table.spark, "inbox")
    for batch_df in split_at_time_midpoint(silver, "as_of"):
        batch_df.write.parquet(input_path, mode="append")
        table.catch_up(
            read_parquet_stream(
                table.spark, input_path, silver.schema, _FILES_PER_BATCH
            )
        )
    return table.read()
