"""Additive totals of outdoor facts, on which nearly every analysis of the air builds.

A row of totals has ``n_facts``, ``n_above`` the pollutant's guideline, ``value_max``, ``last_seen``
and the exact sum of the values, kept as ``unit_sum`` and ``millionth_sum``. :func:`combined` merges
such rows. Spark drops the totals that a query does not use.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from hazelake.config import Scope
from hazelake.functions.arithmetic import (
    MILLION,
    join_amount,
    rounded_ratio,
    split_amount,
)
from hazelake.functions.geo import ZONE
from hazelake.functions.times import hour_start
from hazelake.session import can_broadcast
from hazelake.star import Star

SUM_COLUMNS = ("n_facts", "n_above", "unit_sum", "millionth_sum")
MAX_COLUMNS = ("value_max", "last_seen")

Columns = Sequence[str | Column]


def aggregate_by_location(
    facts: DataFrame, locations: DataFrame, group_cols: Columns = ()
) -> DataFrame:
    """Return one totals row per location and ``group_cols``, joined with the location's columns.

    Facts are aggregated before the join, so high-volume locations do not skew it.

    Args:
        facts: Output of ``Star.facts``. ``group_cols`` may reference its columns.
        locations: Output of ``Star.outdoor_locations``. Facts for other locations are dropped.
    """
    fact_totals = _facts_as_totals(facts, group_cols)
    key_cols = fact_totals.drop(*SUM_COLUMNS, *MAX_COLUMNS).columns
    return (
        fact_totals.groupBy(key_cols)
        .agg(*merge_aggregates())
        .join(locations, "location_key")
    )


def compute_partial_totals(
    facts: DataFrame, locations: DataFrame, group_cols: Columns = ()
) -> DataFrame:
    """Like :func:`aggregate_by_location`, but return partial totals for the caller to merge.

    When the locations are small enough to broadcast, pre-aggregating would only add a shuffle, so
    each fact becomes its own totals row.
    """
    if can_broadcast(locations):
        return _facts_as_totals(facts, group_cols).join(locations, "location_key")
    return aggregate_by_location(facts, locations, group_cols)


def compute_scope_totals(
    star: Star,
    scope: Scope,
    since: datetime | None,
    group_cols: Columns = (),
    grid: int = ZONE,
) -> DataFrame:
    """Apply :func:`compute_partial_totals` to the scope's pollutant and bounding box."""
    facts = star.facts(scope.pollutant, since)
    locations = star.outdoor_locations(scope.box, grid)
    return compute_partial_totals(facts, locations, group_cols)


def compute_hourly_totals(star: Star, pollutant: str) -> DataFrame:
    """Aggregate one pollutant by location and UTC hour (``hour_start``)."""
    return aggregate_by_location(
        star.facts(pollutant), star.outdoor_locations(), [utc_hour()]
    )


def utc_hour() -> Column:
    """Return the grouping column ``hour_start``: ``ts_utc`` truncated to the hour."""
    return hour_start(col("ts_utc")).alias("hour_start")


def merge_aggregates(where: Column | None = None) -> list[Column]:
    """Return aggregate expressions that merge totals rows, optionally filtered, keeping column names."""

    def apply_filter(name: str) -> Column | str:
        return name if where is None else when(where, col(name))

    sums = [F.sum(apply_filter(name)).alias(name) for name in SUM_COLUMNS]
    return sums + [F.max(apply_filter(name)).alias(name) for name in MAX_COLUMNS]


def mean(of: Callable[[str], Column] = col) -> Column:
    """Return the unrounded mean of the facts underlying a totals row.

    Dividing whole millionths rounds only once, so equal means produce identical doubles and tie.

    Args:
        of: Maps a totals column name to an expression. Pass ``F.sum`` to aggregate over several rows.
    """
    millionths = of("unit_sum") * float(MILLION) + of("millionth_sum")
    return millionths / (of("n_facts") * float(MILLION))


def is_mean_above(limit: Column | int) -> Column:
    """Check whether the exact mean is strictly above ``limit``; false if the limit is null."""
    return (_value_sum() > col("n_facts") * limit).eqNullSafe(True)


def rounded_mean() -> Column:
    """Return the mean rounded to one decimal place for display."""
    return rounded_ratio(_value_sum(), col("n_facts"))


def pct_above_limit() -> Column:
    """Return the percentage of facts above the guideline, rounded to one decimal place."""
    return rounded_ratio(col("n_above") * 100, col("n_facts"))


def cleanest_hour() -> Column:
    """Aggregate per-``local_hour`` totals to the hour with the lowest mean; ties go to the earliest."""
    has_mean = col("local_hour").isNotNull() & col("n_facts").isNotNull()
    return min_by("local_hour", when(has_mean, struct(mean(), "local_hour")))


def _facts_as_totals(facts: DataFrame, group_cols: Columns) -> DataFrame:
    value = col("value_ug_m3")
    units, millionths = split_amount(value)
    return facts.select(
        "location_key",
        *group_cols,
        lit(1).alias("n_facts"),
        when(value > col("who_24h_limit"), 1).otherwise(0).alias("n_above"),
        units.alias("unit_sum"),
        millionths.alias("millionth_sum"),
        value.alias("value_max"),
        col("ts_utc").alias("last_seen"),
    )


def _value_sum() -> Column:
    return join_amount(col("unit_sum"), col("millionth_sum"))
