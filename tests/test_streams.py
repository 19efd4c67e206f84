"""Tests that live tables converge to the same result despite out-of-order data and crashes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazelake import Snapshot, schemas
from hazelake.queries.sql import statement
from hazelake.sources.folders import read_parquet_stream
from hazelake.streaming.dedupe import NewMeasurements
from hazelake.streaming.means import HourlyMeans, SlidingZoneMeans
from hazelake.streaming.monitors import ExceedanceAlerts, FeedLateness, SensorBoard
from tests.builders import AS_OF, make_fact, make_df, make_measurement, minutes, values
from tests.comparison import assert_same_rows, connect_duckdb

# Reference SQL statement name -> (source table, live table class, factory for its other inputs).
LIVE_TABLES = {
    "stream_hourly_means": ("silver_measurements", HourlyMeans, lambda _: []),
    "stream_sensor_status": ("silver_measurements", SensorBoard, lambda _: []),
    "stream_exceedance_alerts": ("silver_measurements", ExceedanceAlerts, lambda _: []),
    "stream_sliding_zone_means": (
        "fact_measurement",
        SlidingZoneMeans,
        lambda s: [s.star],
    ),
    "stream_feed_lateness": (
        "feed_readings",
        FeedLateness,
        lambda s: [s.read("feed_runs")],
    ),
}


def crash_before_checkpoint_commit(table, stream_df, monkeypatch, batch: int) -> None:
    """Run the stream, failing after `batch` is written but before its checkpoint is committed."""
    original_write = table._write

    def write_then_crash(updates_df, batch_id):
        original_write(updates_df, batch_id)
        if batch_id == batch:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(table, "_write", write_then_crash)
        table.catch_up(stream_df)


def write_and_stream_rows(spark, input_dir, *rows):
    make_df(spark, schemas.MEASUREMENT, rows).write.parquet(
        str(input_dir), mode="append"
    )
    return read_parquet_stream(spark, str(input_dir), schemas.MEASUREMENT)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_matches_reference_sql_after_out_of_order_input_and_crash(
    spark, hostile_dir, tmp_path, monkeypatch, name
):
    source_name, table_cls, get_extra_inputs = LIVE_TABLES[name]
    rows = pq.read_table(f"{hostile_dir}/{source_name}.parquet")
    input_dir = tmp_path / "inbox"
    shuffled_indices = Random(0).sample(range(len(rows)), len(rows))
    input_dir.mkdir()
    for batch in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch::3]), input_dir / f"{batch}.parquet"
        )

    table = table_cls(
        spark, str(tmp_path / "live"), *get_extra_inputs(Snapshot(spark, hostile_dir))
    )
    stream_df = read_parquet_stream(
        spark, str(input_dir), schemas.ALL_TABLES[source_name], max_files=1
    )
    crash_before_checkpoint_commit(table, stream_df, monkeypatch, batch=1)
    expected = connect_duckdb(hostile_dir).sql(statement(name)).fetchall()
    assert expected
    assert_same_rows(table.catch_up(stream_df).collect(), expected)


def test_deduplication_emits_each_id_once_and_never_updates_it(
    spark, tmp_path, monkeypatch
):
    loaded_df = make_df(
        spark, schemas.FACT_MEASUREMENT, [make_fact(1, measurement_id=1)]
    )
    table = NewMeasurements(spark, str(tmp_path / "live"), loaded_df)
    input_dir = tmp_path / "inbox"
    stream_df = write_and_stream_rows(
        spark, input_dir, make_measurement(1), make_measurement(2, 20.0)
    )
    crash_before_checkpoint_commit(table, stream_df, monkeypatch, batch=0)
    older_duplicate = make_measurement(2, 99.0, as_of=AS_OF - minutes(10**6))
    emitted_df = table.catch_up(
        write_and_stream_rows(
            spark, input_dir, older_duplicate, make_measurement(3, 30.0)
        )
    )
    assert values(emitted_df, "measurement_id", "value") == [(2, 20.0), (3, 30.0)]


def test_late_row_merges_two_alerts(spark, tmp_path):
    def ingest_and_get_alert_durations(*offsets):
        rows = [
            make_measurement(offset, 20.0, at=AS_OF + minutes(offset))
            for offset in offsets
        ]
        table = ExceedanceAlerts(spark, str(tmp_path / "live"))
        alerts = table.catch_up(
            write_and_stream_rows(spark, tmp_path / "inbox", *rows)
        ).collect()
        return sorted(
            (alert.ended_at - alert.started_at) // minutes(1) for alert in alerts
        )

    assert ingest_and_get_alert_durations(0, 30, 150, 190, 300) == [30, 40]
    assert ingest_and_get_alert_durations(90) == [190]
