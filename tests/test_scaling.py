"""Scaling tests: work must not grow with history size, and skewed join keys must be split."""

import json
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from hazelake import Scope, Snapshot, schemas
from hazelake.analytics import exposure, routes
from hazelake.config import DAY, HOUR
from hazelake.operators import facts
from hazelake.operators.decoding import decode
from hazelake.operators.id_sets import find_existing_ids
from hazelake.session import session_settings
from hazelake.sources.landing import land_payloads, read_landed
from hazelake.streaming.means import HourlyMeans
from hazelake.streaming.monitors import ExceedanceAlerts
from tests.builders import (
    AS_OF,
    MEASURED_AT,
    make_fact,
    make_df,
    location,
    make_measurement,
    minutes,
    make_payload,
    make_star,
    values,
)
from tests.test_streams import write_and_stream_rows

# The thresholds of a large cluster, scaled down to the sample dataset.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def rows_moved(
    spark, tmp_path_factory
) -> Callable[[Callable[[], object]], tuple[int, int]]:
    """Return a function that runs a job and counts rows read and shuffled from its event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(job: Callable[[], object]) -> tuple[int, int]:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        job()
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return (
            sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
            sum(
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                for metrics in task_metrics
            ),
        )

    return measure


def test_lookup_with_one_old_id_does_not_scan_full_history(spark, scratch, rows_moved):
    def measure_lookup(n_days: int) -> tuple:
        history_df = scratch.stage(spark.range(n_days * 20_000, numPartitions=n_days))
        next_id = n_days * 20_000
        batch_df = make_df(
            spark, "id long", zip([7, *range(next_id - 10, next_id + 500)])
        )
        assert find_existing_ids(batch_df, history_df, "id").count() == 11
        return rows_moved(
            lambda: find_existing_ids(batch_df, history_df, "id").collect()
        )

    assert measure_lookup(3) == measure_lookup(30) > (0, 0)


@pytest.mark.parametrize("kind", [HourlyMeans, ExceedanceAlerts])
def test_micro_batch_cost_is_independent_of_history_size(
    spark, tmp_path, rows_moved, kind
):
    def measure_batch(n_days: int) -> tuple[int, int]:
        table = kind(spark, str(tmp_path / f"live {n_days}"))
        input_dir = tmp_path / f"inbox {n_days}"
        timestamps = [
            AS_OF - days_ago * DAY - minutes(m)
            for days_ago in range(n_days)
            for m in (0, 40)
        ]
        history_rows = [
            make_measurement(1, 20.0, ts, location_id=n)
            for ts in timestamps
            for n in range(20)
        ]
        table.catch_up(write_and_stream_rows(spark, input_dir, *history_rows))
        batch_rows = [
            make_measurement(2, 20.0, AS_OF + minutes(15), location_id=n)
            for n in range(20)
        ]
        stream_df = write_and_stream_rows(spark, input_dir, *batch_rows)
        return rows_moved(lambda: table.catch_up(stream_df))

    assert measure_batch(2) == measure_batch(30) > (0, 0)

    table_dir = tmp_path / "live 30"
    table = kind(spark, str(table_dir))
    files_before = set(table_dir.rglob("part-*"))
    rows_before = set(values(table.read()))
    late_row = make_measurement(3, 25.0, AS_OF - 9 * DAY - minutes(1), location_id=0)
    rows_after = set(
        values(
            table.catch_up(
                write_and_stream_rows(spark, tmp_path / "inbox 30", late_row)
            )
        )
    )
    assert len(rows_before - rows_after) == len(rows_after - rows_before) == 1
    assert {
        path.parent.name for path in files_before ^ set(table_dir.rglob("part-*"))
    } == {"day=2026-06-28"}


def test_candidate_routes_are_not_shuffled(spark, rows_moved, monkeypatch):
    def make_junction(n: int) -> tuple:
        return n, Decimal("48.8972") + Decimal("0.0005") * n, Decimal("2.355")

    # One street crossing a zone boundary, with a junction every 56 m and a route starting at each.
    monkeypatch.setattr(routes, "_STARTS_PER_AREA", 4, raising=False)
    segments = [(n, *make_junction(n), *make_junction(n + 1), 60) for n in range(11)]
    route_requests = [(n, *make_junction(n), 300) for n in range(12)]
    fact_rows = [
        make_fact(10, MEASURED_AT - n * HOUR, station)
        for n in range(24)
        for station in (1, 2)
    ]
    stations = [location(1, "48.895", "2.355"), location(2, "48.905", "2.355")]
    star = make_star(spark, fact_rows, stations)
    input_dfs = make_df(spark, schemas.PATH_SEGMENT, segments), make_df(
        spark, schemas.ROUTE_REQUEST, route_requests
    )
    results = []
    _, n_shuffled = rows_moved(
        lambda: results.append(routes.recommend_routes(star, Scope(AS_OF), *input_dfs))
    )
    assert values(results[0], "start_hour", "length_km", "n_hours") == 12 * [
        (0, 0.72, 24)
    ]
    # Fewer than one shuffled row per start point, hour and route step.
    assert n_shuffled < 12 * 24 * 6


def test_landed_payloads_are_decoded_without_shuffle(spark, tmp_path, capsys):
    land_payloads(
        make_df(spark, schemas.FEED_PAYLOAD, [make_payload("run")]), str(tmp_path)
    )
    decode(read_landed(spark, str(tmp_path))).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "join, n_joins", [("extract", 2), ("outdoor facts", 1), ("key lookup", 2)]
)
def test_skewed_keys_are_split_in_joins_with_large_dimensions(
    spark, data_dir, scratch, capsys, join, n_joins
):
    def add_key_skew(df, *join_keys: str):
        is_hot = col("measurement_id") % 3 == 0
        uniform_key = pmod(F.hash("measurement_id"), lit(5000)).cast("long")
        skewed_cols = {
            key: when(is_hot, df.first()[key]).otherwise(uniform_key)
            for key in join_keys
        }
        return scratch.stage(df.withColumns(skewed_cols).repartition(8))

    snapshot = Snapshot(spark, str(data_dir / "sf0.01"))
    if join == "key lookup":
        silver_df = add_key_skew(
            snapshot.read("silver_measurements"), "sensor_id", "location_id"
        )
        joined_df = facts.with_dimension_keys(silver_df, snapshot.star())
    else:
        facts_df = add_key_skew(
            snapshot.read("fact_measurement"), "sensor_key", "location_key"
        )
        star = snapshot.star().replacing(fact_measurement=facts_df)
        joined_df = (
            star.flattened() if join == "extract" else exposure.get_outdoor_facts(star)
        )
    with session_settings(spark, LOW_THRESHOLD_CONF):
        joined_df.toArrow()
        joined_df.explain()
    assert capsys.readouterr().out.count("skew=true") == n_joins
