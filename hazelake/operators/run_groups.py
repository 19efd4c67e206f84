"""Add within-run group aggregates to each measurement, for runs of any size.

A typical run has a few thousand readings. A single shuffle moves it into one partition, where window
functions compute all aggregates, and the subsequent report and write reuse that partitioning. An
oversized run would overload its task, so it uses ``groupBy`` and joins back only the failing groups.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, broadcast, col, count

from hazelake.operators.selection import join_aggregates
from hazelake.session import repartition_by_run

MAX_READINGS_PER_TASK = 20_000
# Entries beyond this many in a reading count towards the per-task limit on excess entries.
TYPICAL_ENTRIES_PER_READING = 16
MAX_EXCESS_ENTRIES_PER_TASK = 100_000

# Limits the broadcast to about 10 MB.
_MAX_BROADCAST_RUNS = 100_000


class GroupCheck(NamedTuple):
    """A group-level check that compares rows within a run.

    Attributes:
        key: The grouping columns, which must include ``run_id``. Nulls compare equal.
        summary: Aggregate expressions, keyed by output column name.
        at_fault: A predicate on the aggregates that is true if the group fails the check, in
            which case its rows need the aggregate columns.
    """

    key: Sequence[str]
    summary: Mapping[str, Column]
    at_fault: Column

    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per group."""
        aggregates = [aggregate.alias(name) for name, aggregate in self.summary.items()]
        return df.groupBy(*self.key).agg(*aggregates)


def with_group_aggregates(
    measurements: DataFrame, checks: Sequence[GroupCheck]
) -> DataFrame:
    """Add each check's aggregate columns. They may be null for groups that pass the check.

    Eagerly runs a small job to detect oversized runs.
    """
    oversized = find_oversized_runs(measurements)
    n_oversized = oversized.count()
    if not n_oversized:
        return _aggregate_with_windows(measurements, checks)

    if n_oversized <= _MAX_BROADCAST_RUNS:
        oversized = broadcast(oversized)
    windowed = _aggregate_with_windows(
        measurements.join(oversized, "run_id", "left_anti"), checks
    )
    return windowed.unionByName(
        _aggregate_with_joins(measurements.join(oversized, "run_id", "semi"), checks)
    )


def find_oversized_runs(measurements: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each run with too many readings or excess entries for one task.

    Positions are unique within a run, so only rows outside the typical ranges need to be counted.
    """
    is_excess_reading = ~col("record_pos").between(0, MAX_READINGS_PER_TASK - 1)
    is_excess_entry = ~col("value_pos").between(0, TYPICAL_ENTRIES_PER_READING - 1)
    is_oversized = bool_or(is_excess_reading) | (
        count("*") > MAX_EXCESS_ENTRIES_PER_TASK
    )
    excess_by_run = measurements.filter(is_excess_reading | is_excess_entry).groupBy(
        "run_id"
    )
    return (
        excess_by_run.agg(is_oversized.alias("too_large"))
        .filter("too_large")
        .select("run_id")
    )


def _aggregate_with_windows(df: DataFrame, checks: Sequence[GroupCheck]) -> DataFrame:
    df = repartition_by_run(df)
    for check in checks:
        window = Window.partitionBy(*check.key)
        df = df.withColumns(
            {name: aggregate.over(window) for name, aggregate in check.summary.items()}
        )
    return df


def _aggregate_with_joins(df: DataFrame, checks: Sequence[GroupCheck]) -> DataFrame:
    joined = df
    for check in checks:
        failing_groups = check.summarise(df).filter(check.at_fault)
        joined = join_aggregates(joined, failing_groups, check.key, "left")
    return joined
