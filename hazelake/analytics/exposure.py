"""Outdoor concentrations over time, compared with the WHO guideline."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    least,
    lit,
    sequence,
    size,
    timestamp_add,
    transform,
    when,
)

from hazelake.analytics import totals
from hazelake.config import HOUR, PM25, Scope
from hazelake.functions.air import who_guideline
from hazelake.functions.arithmetic import MILLION, exact_mean, join_amount, trailing_sum
from hazelake.functions.times import window_index, count_whole_periods
from hazelake.operators.medians import compute_exact_medians
from hazelake.operators.timelines import sessionize_periods
from hazelake.schemas import AMOUNT, INT, LONG
from hazelake.star import Star

HOURS_PER_DAY = 24

# A KLL sketch of this size has a normalised rank error below 0.2% at 99% confidence.
_SKETCH_SIZE = 2000


def exceedance_share(star: Star) -> DataFrame:
    """Return the share of facts above the guideline and the active sensors per pollutant and local date."""
    sensor_day_key = ["pollutant_code", "date_key", "sensor_key"]
    outdoor_df = totals.compute_partial_totals(
        star.facts(), star.outdoor_locations(), sensor_day_key
    )
    per_sensor_df = outdoor_df.groupBy(sensor_day_key).agg(*totals.merge_aggregates())
    grouped = star.with_dates(per_sensor_df).groupBy("pollutant_code", "local_date")
    return grouped.agg(*totals.merge_aggregates(), count("*").alias("sensors")).select(
        "pollutant_code",
        "local_date",
        "n_facts",
        "n_above",
        totals.pct_above_limit().alias("pct_above_limit"),
        col("sensors").alias("active_sensors"),
    )


def daily_limit_compliance(star: Star) -> DataFrame:
    """Return the daily mean per location and pollutant, and whether it exceeds the guideline.

    Days with sparse coverage are kept; ``n_hours`` is the number of hours with measurements.
    """
    day_key = ["pollutant_code", "who_24h_limit", "date_key"]
    daily_df = (
        totals.compute_partial_totals(
            star.facts(), star.outdoor_locations(), [*day_key, "local_hour"]
        )
        .groupBy("location_id", *day_key)
        .agg(
            *totals.merge_aggregates(), size(collect_set("local_hour")).alias("n_hours")
        )
    )
    return star.with_dates(daily_df).select(
        "location_id",
        "pollutant_code",
        "local_date",
        "n_facts",
        "n_hours",
        totals.mean().alias("mean_value"),
        col("value_max").alias("max_value"),
        totals.is_mean_above(col("who_24h_limit")).alias("above_limit"),
    )


def rolling_24h_means(star: Star, pollutant: str = PM25) -> DataFrame:
    """Return the hourly mean and trailing 24-hour mean for each location and hour with facts."""
    window = Window.partitionBy("location_id").orderBy("hour_number")
    sums_24h = {
        name: trailing_sum(col(name), window, HOURS_PER_DAY)
        for name in totals.SUM_COLUMNS
    }
    hourly_df = totals.compute_hourly_totals(star, pollutant)
    return hourly_df.withColumn(
        "hour_number", window_index(col("hour_start"), HOUR)
    ).select(
        "location_id",
        "hour_start",
        totals.mean().alias("hour_mean"),
        sums_24h["n_facts"].alias("n_facts_24h"),
        totals.mean(of=sums_24h.get).alias("mean_24h"),
    )


def exceedance_episodes(
    star: Star, pollutant: str = PM25, limit: int | None = None, min_hours: int = 3
) -> DataFrame:
    """Find episodes of consecutive hours in which a location's hourly mean exceeded a limit.

    An hour without facts ends an episode, since its concentration is unknown. ``limit`` defaults to
    the pollutant's guideline.
    """
    exceedance_hours_df = (
        totals.compute_hourly_totals(star, pollutant)
        .filter(
            totals.is_mean_above(who_guideline(pollutant) if limit is None else limit)
        )
        .withColumnRenamed("hour_start", "started_at")
        .withColumn("ended_at", col("started_at") + lit(HOUR))
    )
    episodes_df = (
        sessionize_periods(exceedance_hours_df, ["location_id"], max_gap=timedelta(0))
        .groupBy("location_id", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("*").cast(INT).alias("n_hours"),
            F.max(totals.mean()).alias("peak_hour_mean"),
            totals.mean(of=F.sum).alias("mean_value"),
        )
    )
    return episodes_df.filter(col("n_hours") >= min_hours).drop("spell")


def get_outdoor_facts(star: Star) -> DataFrame:
    """Return the unaggregated facts for outdoor locations."""
    return star.facts().join(star.outdoor_locations(), "location_key", "left_semi")


def weekday_weekend_profile(star: Star) -> DataFrame:
    """Return the mean and exact median per pollutant and local hour, for weekdays and weekends."""
    group_cols = ["pollutant_code", "is_weekend", "local_hour"]
    return compute_exact_medians(
        star.with_dates(get_outdoor_facts(star)), group_cols, "value_ug_m3"
    ).select(
        *group_cols,
        col("n_values").alias("n_facts"),
        exact_mean(col("value_sum"), col("n_values")).alias("mean_value"),
        col("median").alias("median_value"),
    )


def value_percentiles(
    star: Star, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Return approximate percentiles per location and pollutant, in columns such as ``p50``.

    Each task pre-aggregates its rows into a small KLL sketch, so high-volume locations do not cause
    skew. Values are sketched as integer millionths, so every estimate is exactly a stored value,
    regardless of magnitude.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    sketch = kll_sketch_agg_bigint(
        (col("value_ug_m3") * MILLION).cast(LONG), _SKETCH_SIZE
    )
    estimates = transform(
        kll_sketch_get_quantile_bigint(sketch, lit(fractions)),
        lambda millionths: join_amount(lit(0), millionths).cast(AMOUNT),
    )
    return (
        star.facts()
        .groupBy("location_key", "pollutant_code")
        .agg(count("*").alias("n_facts"), estimates.alias("estimates"))
        .join(star.outdoor_locations(), "location_key")
        .select(
            "location_id",
            "pollutant_code",
            "n_facts",
            *(col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def kpi_history(star: Star, scope: Scope) -> DataFrame:
    """Return the dashboard's 24-hour KPIs as of every whole UTC hour (the ``clock`` column).

    Small hourly aggregates, rather than individual facts, are exploded into the 24 sliding windows
    that cover them. To keep the distinct sensor count exact and additive, each window counts a
    sensor only through its latest active hour: an active hour contributes to at most 24 windows,
    until the sensor's next active hour replaces it.
    """
    group_cols = ["sensor_key", totals.utc_hour(), "local_hour"]
    activity_df = totals.compute_scope_totals(star, scope, None, group_cols)
    per_sensor_df = activity_df.groupBy("sensor_key", "hour_start", "local_hour").agg(
        *totals.merge_aggregates()
    )
    next_active_hour = lead("hour_start").over(
        Window.partitionBy("sensor_key").orderBy("hour_start")
    )
    hours_until_next = count_whole_periods(next_active_hour - col("hour_start"), HOUR)
    hourly_df = (
        per_sensor_df.withColumn(
            "hours_counted", least(hours_until_next, lit(HOURS_PER_DAY))
        )
        .groupBy("hour_start", "local_hour", "hours_counted")
        .agg(*totals.merge_aggregates(), count("*").alias("sensors"))
    )
    counted_sensors = when(col("age") <= col("hours_counted"), col("sensors"))
    return (
        hourly_df.withColumn("age", explode(sequence(lit(1), lit(HOURS_PER_DAY))))
        .groupBy(
            timestamp_add("HOUR", "age", "hour_start").alias("clock"), "local_hour"
        )
        .agg(*totals.merge_aggregates(), F.sum(counted_sensors).alias("sensors"))
        .groupBy("clock")
        .agg(
            *totals.merge_aggregates(),
            F.sum("sensors").alias("active_sensors"),
            totals.cleanest_hour().alias("best_hour"),
        )
        .withColumns(
            {"pm25": totals.rounded_mean(), "pct_above_limit": totals.pct_above_limit()}
        )
        .select("clock", "pm25", "pct_above_limit", "active_sensors", "best_hour")
    )
