"""Ingestion from raw responses to the star schema: the full job, recovery and individual layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from hazelake import schemas
from hazelake.analytics import dashboard
from hazelake.analytics.runs import count_per_run
from hazelake.config import DEFAULT_THRESHOLDS, Scope, Thresholds
from hazelake.functions.times import timestamp_literal
from hazelake.operators import decoding, gate, rules
from hazelake.operators.decoding import decode, with_run_date
from hazelake.operators.normalize import normalize
from hazelake.plans import ingest, recovery
from hazelake.plans.load import build_star, load_star
from hazelake.queries import rehearsal
from hazelake.queries.quality import validate_feed
from hazelake.queries.rehearsal import BACKLOG_END_SCOPE, LOGGED_AT
from hazelake.session import run_concurrently
from hazelake.sources.folders import even_scans
from hazelake.sources.lake import Lake
from hazelake.sources.landing import land_payloads, read_landed
from hazelake.sources.scratch import Scratch, checkpoint, new_scratch_path
from hazelake.sources.snapshot import Snapshot
from hazelake.streaming.ingest import start_ingestion

_ROW_KEY_AND_PARTITION_COLUMNS = (*rules.ROW_KEY, "year", "month", "day")
_NON_STAR_COLUMNS = ("run_date", "reading_id", "raw_value", "reject_reasons")
_LOW_MAX_VALUE_THRESHOLDS = Thresholds(max_value=1)


def ingest_runs(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Land and ingest the pending responses, returning one row per run with its outcome."""
    lake, landing_dir = _create_lake_with_landed_backlog(Snapshot(spark, data_dir))
    return ingest.ingest_landed(lake, landing_dir, thresholds, LOGGED_AT)


def ingest_stream(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Stream the pending responses with a restart halfway through, and return the added facts."""
    snapshot = Snapshot(spark, data_dir)
    lake = rehearsal.create_working_copy(snapshot, schemas.LOG_TABLES)
    landing_dir = new_scratch_path(spark, "landing")
    for payloads in rehearsal.split_at_time_midpoint(
        snapshot.read("feed_payloads"), "as_of"
    ):
        land_payloads(payloads, landing_dir)
        start_ingestion(lake, landing_dir, thresholds, every=None).awaitTermination()
    return rehearsal.read_added_facts(lake)


def replay_bronze(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Ingest, then replay bronze. Return each run's log entry and its row count in each table."""
    lake, landing_dir = _create_lake_with_landed_backlog(Snapshot(spark, data_dir))
    ingest.ingest_landed(lake, landing_dir, thresholds, LOGGED_AT)
    replayed = ingest.replay_archive(lake, thresholds=thresholds, logged_at=LOGGED_AT)
    log_entries = lake.ingestion_log.read().join(replayed, "run_id", "left_semi")
    return _count_stored_rows(
        log_entries.select("run_id", "status", *gate.RUN_COUNTS),
        n_silver_rows=lake.silver.read(),
        n_quarantine_rows=lake.quarantine.read(),
        n_facts=lake.fact_measurement.read(),
    )


def replay_silver(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Ingest, then reload from silver and return the log entry of each reloaded run.

    The load is idempotent, so the entries show all rows ignored and none inserted.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = rehearsal.create_working_copy(snapshot, schemas.LOG_TABLES)
    runs = with_run_date(snapshot.read("feed_runs"))
    readings = snapshot.read("feed_readings")
    ingest.ingest_readings(lake, runs, readings, thresholds, LOGGED_AT)
    reloaded = recovery.reload_silver(lake, logged_at=LOGGED_AT)
    log_entries = lake.ingestion_log.read().join(reloaded, "run_id", "left_semi")
    return log_entries.select("run_id", "status", "n_inserted", "n_ignored")


def recover_crashed_runs(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    loaded_until: datetime = rehearsal.CRASHED_AT,
) -> DataFrame:
    """Simulate a crash after writing silver and the facts before ``loaded_until``, then recover.

    Returns one row per ingestion log entry after recovery, with the fact count for its run.
    """
    snapshot = Snapshot(spark, data_dir)
    crashed_lake = rehearsal.create_working_copy(snapshot, schemas.LOG_TABLES)
    runs = with_run_date(snapshot.read("feed_runs"))
    readings = snapshot.read("feed_readings")
    with Scratch(spark) as scratch, even_scans(spark):
        attempt, checked_df = ingest.check_runs(
            crashed_lake, runs, readings, thresholds, scratch
        )
        ingest.store_checked(crashed_lake, attempt, checked_df, LOGGED_AT)
        crashed_lake.seed_pollutants()
        passed_df = gate.admitted(checked_df, attempt.report)
        load_star(
            crashed_lake,
            passed_df.filter(col("as_of") < timestamp_literal(loaded_until)),
        )

    lake = Lake(spark, crashed_lake.root, base=snapshot)
    recovery.recover_runs(lake, LOGGED_AT)
    log_entries = lake.ingestion_log.read().select("run_id", "status", *gate.RUN_COUNTS)
    return count_per_run(log_entries, n_facts=lake.fact_measurement.read())


def rerun_after_quality_alert(
    spark: SparkSession,
    data_dir: str,
    mistaken: Thresholds = _LOW_MAX_VALUE_THRESHOLDS,
    corrected: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Ingest with misconfigured thresholds, then corrected ones. Return both outcomes per run."""
    snapshot = Snapshot(spark, data_dir)
    lake = rehearsal.create_working_copy(snapshot, schemas.LOG_TABLES)
    runs = with_run_date(snapshot.read("feed_runs"))
    readings = snapshot.read("feed_readings")
    initial_df = ingest.ingest_readings(
        lake, runs, readings, mistaken, LOGGED_AT
    ).select(
        "run_id",
        col("pass_rate").alias("first_pass_rate"),
        col("status").alias("first_status"),
    )
    rerun_df = ingest.ingest_readings(lake, runs, readings, corrected, LOGGED_AT)
    return _count_stored_rows(
        initial_df.join(
            rerun_df.select("run_id", "pass_rate", "status", "n_inserted"), "run_id"
        ),
        n_silver_rows=lake.silver.read(),
        n_quarantine_rows=lake.quarantine.read(),
    )


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and decode the pending responses, returning one row per reading.

    Unreadable runs produce no rows. The application log reports them separately from empty runs.
    """
    landing_dir = new_scratch_path(spark, "landing")
    land_payloads(Snapshot(spark, data_dir).read("feed_payloads"), landing_dir)
    with Scratch(spark) as scratch:
        decoded = ingest.stage_decoded(
            decode(read_landed(spark, landing_dir)).drop("body"), scratch
        )
        ingest.log_outcomes(decoding.summarize_scan_outcomes(decoded))
        return checkpoint(
            decoding.extract_reading_headers(decoding.explode_readings(decoded))
        )


def feed_scan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending response's outcome (readable, empty or failed) and reading count."""
    return decoding.summarize_scan_outcomes(
        decode(Snapshot(spark, data_dir).read("feed_payloads"))
    )


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readable responses twice and return each archived body's size and SHA-256."""
    snapshot = Snapshot(spark, data_dir)
    bronze = rehearsal.create_empty_lake(snapshot).bronze
    with Scratch(spark) as scratch:
        decoded = decode(with_run_date(snapshot.read("feed_payloads")))
        readable = ingest.stage_decoded(
            decoded.filter("readable").drop("readings"), scratch
        )
        bronze.archive(readable)
        bronze.archive(readable)
    return bronze.read().select(
        "run_id",
        "run_date",
        "as_of",
        octet_length("body").cast(schemas.LONG).alias("n_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the decoded readings into one typed measurement per pollutant entry."""
    return normalize(Snapshot(spark, data_dir).read("feed_readings"))


def silver_build(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate the decoded readings, write the valid measurements to silver and read them back."""
    snapshot = Snapshot(spark, data_dir)
    silver = rehearsal.create_empty_lake(snapshot).silver
    checked_df, runs = validate_feed(snapshot, thresholds)
    with Scratch(spark) as scratch:
        silver.replace(runs, scratch.stage(rules.select_valid(checked_df)))
    return silver.read().select(
        *_ROW_KEY_AND_PARTITION_COLUMNS,
        "measurement_id",
        "sensor_id",
        "location_id",
        "pollutant_code",
        "value",
        "ts_utc",
        "local_date",
        "local_hour",
    )


def quarantine_write(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate the decoded readings, quarantine the rejected rows and read them back."""
    snapshot = Snapshot(spark, data_dir)
    quarantine = rehearsal.create_empty_lake(snapshot).quarantine
    checked_df, runs = validate_feed(snapshot, thresholds)
    with Scratch(spark) as scratch:
        quarantine.replace(runs, scratch.stage(rules.select_rejected(checked_df)))
    return quarantine.read().select(
        *_ROW_KEY_AND_PARTITION_COLUMNS,
        "measurement_id",
        "sensor_id",
        "pollutant_code",
        "raw_value",
        "ts_utc",
        "reject_reasons",
    )


def feed_to_map(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = BACKLOG_END_SCOPE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the 24-hour map end to end from the decoded readings.

    Applies the validation rules and the quality gate, then builds a star schema from scratch.
    """
    checked_df, runs = validate_feed(Snapshot(spark, data_dir), thresholds)
    with Scratch(spark) as scratch:
        checked_df = scratch.stage(checked_df.drop(*_NON_STAR_COLUMNS))
        report = scratch.stage(gate.run_report(checked_df, runs, thresholds))
        points = dashboard.aggregate_map_points(
            build_star(gate.admitted(checked_df, report)), scope
        )
        return checkpoint(points.withColumnRenamed("n_facts", "n_measurements"))


def _count_stored_rows(runs: DataFrame, **tables: DataFrame) -> DataFrame:
    """Eagerly count each run's rows, packing many small per-run files into each scan task."""
    with even_scans(runs.sparkSession):
        return checkpoint(count_per_run(runs, **tables))


def _create_lake_with_landed_backlog(snapshot: Snapshot) -> tuple[Lake, str]:
    landing_dir = new_scratch_path(snapshot.spark, "landing")
    lake, _ = run_concurrently(
        snapshot.spark,
        lambda: rehearsal.create_working_copy(snapshot, schemas.LOG_TABLES),
        lambda: land_payloads(snapshot.read("feed_payloads"), landing_dir),
    )
    return lake, landing_dir
