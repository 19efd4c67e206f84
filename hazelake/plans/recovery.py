"""Load runs from the silver layer alone, to recover from a crash or verify idempotency."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazelake.plans.ingest import finish_runs
from hazelake.plans.load import load_star
from hazelake.sources.attempts import LOGGED
from hazelake.sources.folders import even_scans
from hazelake.sources.lake import Lake
from hazelake.sources.scratch import Scratch


def recover_runs(lake: Lake, logged_at: datetime | None = None) -> DataFrame:
    """Complete every run that was interrupted after writing to silver but before being logged.

    Loads the runs that passed the quality gate, logs all recovered runs and returns their outcomes.
    Rows loaded before the interruption count as ignored. This is a no-op if no run is unfinished.
    """
    unfinished_attempts = lake.attempts.unfinished()
    gate_results = lake.attempts.verdicts().filter(
        col("attempt").isin(unfinished_attempts)
    )
    outcomes = _load_and_log(lake, gate_results, logged_at)
    lake.attempts.mark(unfinished_attempts, LOGGED)
    return outcomes


def reload_silver(
    lake: Lake, run_ids: Iterable[str] | None = None, logged_at: datetime | None = None
) -> DataFrame:
    """Reload the runs that passed the quality gate and update their log entries.

    Pass ``run_ids`` to reload a subset. Silver also contains valid rows from runs that failed the
    gate; those are not loaded.
    """
    gate_results = lake.attempts.verdicts().filter("passed")
    if run_ids is not None:
        gate_results = gate_results.filter(col("run_id").isin(list(run_ids)))
    return _load_and_log(lake, gate_results, logged_at)


def _load_and_log(
    lake: Lake, gate_results: DataFrame, logged_at: datetime | None
) -> DataFrame:
    lake.seed_pollutants()
    with Scratch(lake.spark) as scratch, even_scans(lake.spark):
        report = scratch.stage(gate_results)
        # Stage the input: the load scans it several times, and silver has one small file per run.
        passed_df = scratch.stage(lake.silver.read_runs(report.filter("passed")))
        return finish_runs(lake, report, load_star(lake, passed_df), logged_at)
