"""Data quality queries: validation of decoded readings, run-level reports and feed profiling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import feed
from hazelake.analytics.thresholds import CANDIDATE_THRESHOLDS, analyze_sensitivity
from hazelake.config import DEFAULT_THRESHOLDS, Thresholds
from hazelake.operators import facts, gate, rules
from hazelake.operators.decoding import with_run_date
from hazelake.operators.normalize import normalize
from hazelake.operators.selection import DELIVERY_ORDER
from hazelake.plans.repair import release_quarantine
from hazelake.queries.rehearsal import LOGGED_AT, create_working_copy
from hazelake.sources.scratch import Scratch, new_scratch_path
from hazelake.sources.snapshot import Snapshot


def validate_feed(
    snapshot: Snapshot, thresholds: Thresholds
) -> tuple[DataFrame, DataFrame]:
    """Validate a snapshot's decoded readings and return the measurements and their runs."""
    runs = with_run_date(snapshot.read("feed_runs"))
    return (
        rules.validate(normalize(snapshot.read("feed_readings")), runs, thresholds),
        runs,
    )


def validate_measurements(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return every measurement with its validity flag and any reject reasons."""
    validated, _ = validate_feed(Snapshot(spark, data_dir), thresholds)
    return validated.select(
        *rules.ROW_KEY, "measurement_id", "is_valid", "reject_reasons"
    )


def rule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete measurements with their missing fields."""
    return rules.find_incomplete(_read_measurements(spark, data_dir))


def rule_accuracy(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return measurements with an implausible value or position, and the failure reason."""
    return rules.find_inaccurate(_read_measurements(spark, data_dir), thresholds)


def rule_pair_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurement pairs in which PM2.5 exceeds PM10."""
    return rules.find_inverted_pairs(_read_measurements(spark, data_dir))


def rule_time_limits(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return measurements that are stale or future-dated relative to their run's as-of time."""
    runs = with_run_date(Snapshot(spark, data_dir).read("feed_runs"))
    return rules.find_stale_or_future(
        _read_measurements(spark, data_dir), runs, thresholds
    )


def rule_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate measurements within a run, each with the reading of its first occurrence."""
    return rules.find_duplicates(_read_measurements(spark, data_dir))


def quality_report(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each run's validation counts and whether it passes the quality gate."""
    report = _build_quality_report(Snapshot(spark, data_dir), thresholds)
    return report.select(
        "run_id", "n_total", "n_valid", "n_rejected", "pass_rate", "passed"
    )


def quality_rule_report(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count checked and rejected measurements per run and rule, without writing to the log."""
    per_rule = gate.rule_report(
        _build_quality_report(Snapshot(spark, data_dir), thresholds)
    )
    return per_rule.select("run_id", "rule", "n_checked", "n_rejected", "pass_rate")


def quality_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert per run failing the quality gate, with its main cause and quarantine path."""
    return gate.alerts(
        _build_quality_report(Snapshot(spark, data_dir), thresholds)
    ).drop("run_date")


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Thresholds] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the pending runs and measurements that would pass under each set of thresholds."""
    runs = with_run_date(Snapshot(spark, data_dir).read("feed_runs"))
    return analyze_sensitivity(_read_measurements(spark, data_dir), runs, candidates)


def quality_log_upsert(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    logged_at: datetime = LOGGED_AT,
) -> DataFrame:
    """Upsert the pending runs' results into a copy of the quality log and return it."""
    snapshot = Snapshot(spark, data_dir)
    log = create_working_copy(snapshot, ["quality_log"]).quality_log
    with Scratch(spark) as scratch:
        report = scratch.stage(_build_quality_report(snapshot, thresholds))
        log.upsert(gate.quality_log_entries(report, logged_at))
    return log.read()


def ingestion_log_upsert(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    logged_at: datetime = LOGGED_AT,
) -> DataFrame:
    """Upsert the pending runs' expected outcomes into a copy of the ingestion log and return it."""
    snapshot = Snapshot(spark, data_dir)
    log = create_working_copy(snapshot, ["ingestion_log"]).ingestion_log
    validated, runs = validate_feed(snapshot, thresholds)
    with Scratch(spark) as scratch:
        validated = scratch.stage(
            validated.select(
                "measurement_id", *DELIVERY_ORDER, *rules.VALIDATION_COLUMNS
            )
        )
        report = scratch.stage(gate.run_report(validated, runs, thresholds))
        accepted = gate.admitted(validated, report)
        inserted = facts.deduplicate_by_measurement_id(
            accepted, snapshot.read("fact_measurement")
        )
        outcomes = scratch.stage(
            gate.run_outcomes(report, facts.summarize_load(accepted, inserted))
        )
        log.upsert(gate.ingestion_log_entries(outcomes, logged_at))
    return log.read()


def feed_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and ranges for every value type in the feed, including those not ingested."""
    return feed.value_profile(Snapshot(spark, data_dir).read("feed_readings"))


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined measurements by run date, sensor model and failed rule."""
    return feed.quarantine_breakdown(
        Snapshot(spark, data_dir).read("quarantined_measurements")
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Recover valid measurements that were quarantined because the upper limit was too low."""
    snapshot = Snapshot(spark, data_dir)
    release = release_quarantine(
        snapshot.read("quarantined_measurements"),
        snapshot.read("fact_measurement"),
        new_scratch_path(spark, "release"),
        thresholds,
    )
    return release.released.select(
        "measurement_id",
        *rules.ROW_KEY,
        "sensor_id",
        "location_id",
        "pollutant_code",
        "value",
        "ts_utc",
    )


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(Snapshot(spark, data_dir).read("feed_readings"))


def _build_quality_report(snapshot: Snapshot, thresholds: Thresholds) -> DataFrame:
    return gate.run_report(*validate_feed(snapshot, thresholds), thresholds)
