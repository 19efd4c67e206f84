"""Air quality metrics by location and hour for the dashboard and the runners' page.

Unless a function says otherwise, means are computed over individual facts, not over other means.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from hazelake.analytics import totals
from hazelake.config import DAY, Scope
from hazelake.functions.air import (
    air_band,
    who_guideline,
    heat_weight,
    within_guideline,
)
from hazelake.functions.arithmetic import exact_mean, to_amount
from hazelake.functions.geo import CELL, ZONE, grid_cell_columns
from hazelake.functions.times import timestamp_literal
from hazelake.star import Star

CALENDAR_DAYS = 7


def aggregate_map_points(star: Star, scope: Scope) -> DataFrame:
    """Return each point's 24-hour fact count and mean concentration, merging co-located sensors."""
    return (
        totals.compute_scope_totals(star, scope, scope.last_day)
        .groupBy("latitude", "longitude")
        .agg(*totals.merge_aggregates())
        .select("latitude", "longitude", "n_facts", totals.rounded_mean().alias("pm25"))
    )


def location_means(star: Star, scope: Scope) -> DataFrame:
    """Return the coordinates and mean concentration of each map point."""
    return aggregate_map_points(star, scope).drop("n_facts")


def map_layer(star: Star, scope: Scope) -> DataFrame:
    """Return the map points with their air quality band, guideline flag and heat map weight."""
    column_builders = {
        "band": air_band,
        "within_limit": within_guideline,
        "heat": heat_weight,
    }
    return location_means(star, scope).withColumns(
        {
            name: build_col(col("pm25"), scope.pollutant)
            for name, build_col in column_builders.items()
        }
    )


def grid_means(star: Star, scope: Scope, cells_per_degree: int = ZONE) -> DataFrame:
    """Average the map points per grid cell, weighting points equally. Empty cells are omitted."""
    grouped = (
        location_means(star, scope)
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy(*CELL)
    )
    cell_mean = exact_mean(F.sum(to_amount(col("pm25"))), count("*"))
    return grouped.agg(count("*").alias("n_points"), cell_mean.alias("pm25"))


def hour_day_pivot(star: Star, scope: Scope, today: date | None = None) -> DataFrame:
    """Pivot the mean concentration per local hour into heat map columns ``d0`` (today) to ``d6``.

    ``today`` defaults to the scope's UTC date. Just after local midnight, new facts are therefore
    dated tomorrow; they produce a row for their hour but do not contribute to any day column.
    """
    today = today or scope.today
    week_star = star.from_date(today - (CALENDAR_DAYS - 1) * DAY)
    keys = ["date_key", "local_hour"]
    hourly_df = (
        totals.compute_scope_totals(week_star, scope, None, keys)
        .groupBy(keys)
        .agg(*totals.merge_aggregates())
    )
    means_df = week_star.with_dates(hourly_df).withColumn(
        "level", totals.rounded_mean()
    )
    day_cols = [
        F.max(when(col("local_date") == today - days_ago * DAY, col("level"))).alias(
            f"d{days_ago}"
        )
        for days_ago in range(CALENDAR_DAYS)
    ]
    return _sort_by_hour(means_df.groupBy("local_hour").agg(*day_cols))


def hourly_profile(star: Star, scope: Scope) -> DataFrame:
    """Return the 7-day mean concentration per local hour. Hours without facts are omitted."""
    hourly_df = _aggregate_by_local_hour(star, scope, scope.last_week)
    return _sort_by_hour(
        hourly_df.select("local_hour", totals.rounded_mean().alias("pm25"))
    )


def hour_slots(star: Star, scope: Scope) -> DataFrame:
    """Return all 24 hourly slots with their 7-day mean and air quality band, flagging the cleanest."""
    weekly_df = _aggregate_by_local_hour(star, scope, scope.last_week).agg(
        map_from_entries(
            collect_list(struct("local_hour", totals.rounded_mean()))
        ).alias("levels"),
        totals.cleanest_hour().alias("best_hour"),
    )
    slots_df = weekly_df.withColumn("local_hour", explode(sequence(lit(0), lit(23))))
    pm25 = try_element_at("levels", "local_hour")
    return slots_df.select(
        "local_hour",
        pm25.alias("pm25"),
        air_band(pm25, scope.pollutant).alias("band"),
        col("local_hour").eqNullSafe(col("best_hour")).alias("is_best"),
    )


def dashboard_kpis(star: Star, scope: Scope) -> DataFrame:
    """Return one row of 24-hour KPIs: share above the guideline, best hour and active sensors."""
    metrics_df = _compute_headline_metrics(star, scope, best_hour_since=scope.last_day)
    return metrics_df.select("pct_above_limit", "best_hour", "active_sensors")


def air_summary(star: Star, scope: Scope) -> DataFrame:
    """Return one row for the page banner: 24-hour metrics and the best hour of the last week."""
    return _compute_headline_metrics(
        star, scope, best_hour_since=scope.last_week
    ).select(
        "pm25",
        "pct_above_limit",
        "active_sensors",
        col("last_seen").alias("latest_ts"),
        "best_hour",
        who_guideline(scope.pollutant).alias("who_limit"),
    )


def _aggregate_by_local_hour(star: Star, scope: Scope, since: datetime) -> DataFrame:
    totals_df = totals.compute_scope_totals(star, scope, since, ["local_hour"])
    return totals_df.groupBy("local_hour").agg(*totals.merge_aggregates())


def _sort_by_hour(hourly_df: DataFrame) -> DataFrame:
    # With at most 24 rows, sort in one partition to avoid the range sampling pass of ``orderBy``.
    return hourly_df.coalesce(1).sortWithinPartitions("local_hour")


def _compute_headline_metrics(
    star: Star, scope: Scope, best_hour_since: datetime
) -> DataFrame:
    """Return exactly one row of metrics, using grouping sets by hour and active sensor to scan once."""
    active_sensor = when(
        col("ts_utc") >= timestamp_literal(scope.last_day), col("sensor_key")
    )
    group_cols = ["local_hour", active_sensor.alias("active_sensor")]
    subtotals_df = (
        totals.compute_scope_totals(star, scope, best_hour_since, group_cols)
        .groupingSets(
            [["local_hour"], ["active_sensor"]], "local_hour", "active_sensor"
        )
        .agg(*totals.merge_aggregates())
    )
    return subtotals_df.agg(
        totals.cleanest_hour().alias("best_hour"),
        count("active_sensor").alias("active_sensors"),
        *totals.merge_aggregates(where=col("active_sensor").isNotNull()),
    ).withColumns(
        {"pm25": totals.rounded_mean(), "pct_above_limit": totals.pct_above_limit()}
    )
