"""Integrity audits for the warehouse and its logs, plus the fact table repair job."""

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import audits, runs
from hazelake.plans.repair import repair_facts
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measurement ids in the fact table."""
    return audits.duplicate_ids(Snapshot(spark, data_dir).read("fact_measurement"))


def duplicate_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of sensor, pollutant and timestamp with more than one fact."""
    return audits.duplicate_grains(Snapshot(spark, data_dir).read("fact_measurement"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each unique, not-null and foreign key constraint."""
    return audits.count_constraint_violations(Snapshot(spark, data_dir).read)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs with their counts."""
    return runs.recent_runs(Snapshot(spark, data_dir).read("ingestion_log"))


def latest_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality rule for the latest run."""
    return runs.latest_run_quality(Snapshot(spark, data_dir).read("quality_log"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each job's 15-minute schedule."""
    return runs.missed_runs(Snapshot(spark, data_dir).read("quality_log"))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quality rule's daily pass rate and worst run."""
    return runs.quality_trend(Snapshot(spark, data_dir).read("quality_log"))


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged counts with its rows in the fact and quarantine tables."""
    snapshot = Snapshot(spark, data_dir)
    return runs.reconcile(
        snapshot.read("ingestion_log"),
        snapshot.read("fact_measurement"),
        snapshot.read("quarantined_measurements"),
    )


def fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table without key violations and return each removed fact with its reason."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_scratch_path(spark, "repair")
    result = repair_facts(snapshot.star(), snapshot.read("quality_log"), folder)
    return result.removed.drop("date_key", "local_hour")
