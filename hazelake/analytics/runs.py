"""Monitoring and reconciliation of ingestion runs, based on the ingestion and quality logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from hazelake.config import RUN_INTERVAL
from hazelake.functions.times import count_whole_periods
from hazelake.operators.gate import RUN_COUNTS
from hazelake.operators.selection import count_rows_by_key
from hazelake.operators.timelines import find_gaps
from hazelake.schemas import DATE


def recent_runs(ingestion_log: DataFrame, n_runs: int = 10) -> DataFrame:
    """Return the latest runs across all jobs, newest first, with their row counts."""
    runs_df = ingestion_log.select("run_id", "status", *RUN_COUNTS, "executed_at")
    return runs_df.orderBy(desc("executed_at"), desc("run_id")).limit(n_runs)


def latest_run_quality(quality_log: DataFrame) -> DataFrame:
    """Return the result of each quality rule for the most recently logged run."""
    latest_run_df = (
        quality_log.orderBy(desc("created_at"), desc("run_id"))
        .limit(1)
        .select("run_id")
    )
    rule_results_df = quality_log.filter(
        col("run_id") == latest_run_df.scalar()
    ).orderBy("rule")
    return rule_results_df.select(
        "run_id", "rule", "n_checked", "n_rejected", "pass_rate", "created_at"
    )


def missed_runs(
    quality_log: DataFrame, interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Find gaps in each job's schedule using first-attempt timestamps, which replays preserve."""
    gap_duration = col("gap_end") - col("gap_start")
    n_intervals = count_whole_periods(gap_duration + lit(interval / 2), interval)
    gaps_df = find_gaps(quality_log, ["job_id"], "created_at", longer_than=interval)
    return gaps_df.withColumn("n_missed", n_intervals - 1).filter("n_missed > 0")


def quality_trend(quality_log: DataFrame) -> DataFrame:
    """Return each rule's pass rate and worst run per UTC day, with the previous day's pass rate."""
    n_checked = col("n_checked")
    n_rejected = col("n_rejected")
    worst_run_id = F.min(when(n_checked > 0, struct("pass_rate", "run_id"))).run_id
    daily_df = quality_log.groupBy(
        "rule", col("created_at").cast(DATE).alias("log_date")
    ).agg(
        count("*").alias("n_runs"),
        F.sum(n_checked).alias("n_checked"),
        F.sum(n_rejected).alias("n_rejected"),
        worst_run_id.alias("worst_run_id"),
    )
    pass_rate = coalesce(
        try_divide(100.0 * (n_checked - n_rejected), n_checked), lit(0.0)
    )
    previous_day_window = (
        Window.partitionBy("rule").orderBy(unix_date("log_date")).rangeBetween(-1, -1)
    )
    return daily_df.select(
        "rule",
        "log_date",
        "n_runs",
        "n_checked",
        "n_rejected",
        pass_rate.alias("pass_rate"),
        first(pass_rate).over(previous_day_window).alias("previous_pass_rate"),
        "worst_run_id",
    )


def count_per_run(runs_df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per keyword argument with that table's row count for each ``run_id``."""
    return runs_df.join(count_rows_by_key("run_id", **tables), "run_id", "left").fillna(
        0, list(tables)
    )


def reconcile(
    ingestion_log: DataFrame, facts: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile each run's logged counts with its stored fact and quarantine row counts.

    ``verdict`` is ``ok``, ``unlogged``, ``incomplete`` if a logged count is null, ``replayed`` if the
    only difference is that a replay overwrote the insert count with 0, or otherwise ``mismatch``.
    """
    n_inserted = col("n_inserted")
    n_rejected = col("n_rejected")
    reject_counts_match = n_rejected == col("n_quarantined")
    verdict = (
        when(col("status").isNull(), "unlogged")
        .when(n_inserted.isNull() | n_rejected.isNull(), "incomplete")
        .when(reject_counts_match & (n_inserted == col("n_facts")), "ok")
        .when(reject_counts_match & (n_inserted == 0), "replayed")
        .otherwise("mismatch")
    )
    stored_counts_df = count_rows_by_key(
        "run_id", n_facts=facts, n_quarantined=quarantine
    ).dropna(subset=["run_id"])
    return (
        ingestion_log.join(stored_counts_df, "run_id", "full")
        .fillna(0, ["n_facts", "n_quarantined"])
        .select(
            "run_id",
            n_inserted.alias("logged_inserted"),
            "n_facts",
            n_rejected.alias("logged_rejected"),
            "n_quarantined",
            verdict.alias("verdict"),
        )
    )
