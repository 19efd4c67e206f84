"""Estimate the gain of each uncalibrated sensor relative to the other sensors in its zone.

On the log scale, an observation is modelled as a zone-day level plus a sensor bias. Levels and
biases are fitted by alternating least squares. Each bias is regularized with one unbiased
pseudo-observation, so a sensor with little history stays near a gain of 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
)

from hazelake.analytics import totals
from hazelake.config import PM25, Scope
from hazelake.functions.geo import CELL
from hazelake.operators.selection import join_aggregates
from hazelake.sources.scratch import Scratch, checkpoint
from hazelake.star import Star

_ZONE_DAY_KEY = ["local_date", *CELL]

# Each level row holds four numbers, so this limit keeps the broadcast to about 20 MB.
_MAX_BROADCAST_LEVELS = 500_000


def build_observations(star: Star, pollutant: str = PM25) -> DataFrame:
    """Return the mean of ln(1 + value) per outdoor sensor, zone and local date as ``observed``."""
    location_totals_df = (
        star.facts(pollutant)
        .filter("value_ug_m3 >= 0")
        .groupBy("location_key", "sensor_key", "date_key")
        .agg(F.sum(log1p("value_ug_m3")).alias("log_sum"), count("*").alias("n_facts"))
        .join(star.outdoor_locations().dropna(subset=CELL), "location_key")
    )
    return (
        star.with_sensor_ids(star.with_dates(location_totals_df))
        .groupBy("sensor_id", *_ZONE_DAY_KEY)
        .agg((F.sum("log_sum") / F.sum("n_facts")).alias("observed"))
    )


def fit_gains(observations_df: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Fit sensor biases to the output of :func:`build_observations`.

    Returns one row per sensor with ``n_observations`` and ``gain``, which is exp(bias).
    """
    if n_iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    sensor_window = Window.partitionBy("sensor_id")
    residual = col("observed") - col("level")
    with Scratch(observations_df.sparkSession) as scratch:
        observations_df = scratch.stage(observations_df)
        can_broadcast = (
            observations_df.select(_ZONE_DAY_KEY).distinct().count()
            <= _MAX_BROADCAST_LEVELS
        )
        if can_broadcast:
            # Broadcasting the levels means the observations are shuffled only once.
            observations_df = observations_df.repartition("sensor_id")
        with_bias_df = observations_df.withColumn("bias", lit(0.0))
        for _ in range(n_iterations):
            level = avg(col("observed") - col("bias")).alias("level")
            levels_df = with_bias_df.groupBy(_ZONE_DAY_KEY).agg(level)
            levels_df = broadcast(levels_df) if can_broadcast else levels_df
            with_level_df = join_aggregates(observations_df, levels_df, _ZONE_DAY_KEY)
            bias = F.sum(residual).over(sensor_window) / (
                count("*").over(sensor_window) + 1
            )
            with_bias_df = with_level_df.withColumn("bias", bias)
        gain = exp(F.sum(residual) / (count("*") + 1)).alias("gain")
        by_sensor = with_level_df.groupBy("sensor_id")
        return checkpoint(by_sensor.agg(count("*").alias("n_observations"), gain))


def calibrated_map(star: Star, scope: Scope) -> DataFrame:
    """Return the 24-hour map with ``calibrated_pm25``, corrected for each sensor's gain.

    The gain cannot distinguish a sensor that reads high from a site that is consistently more
    polluted than its zone, so the measured ``pm25`` is also returned. A missing gain defaults to 1.
    """
    gains_df = fit_gains(build_observations(star, scope.pollutant)).join(
        star.dim_sensor, "sensor_id"
    )
    corrected_mean = greatest(
        (1 + totals.mean()) / coalesce("gain", lit(1)) - 1, lit(0)
    )
    calibrated_pm25 = F.round(
        F.sum(corrected_mean * col("n_facts")) / F.sum("n_facts"), 1
    )
    return (
        totals.compute_scope_totals(star, scope, scope.last_day, ["sensor_key"])
        .groupBy("latitude", "longitude", "sensor_key")
        .agg(*totals.merge_aggregates())
        .join(gains_df, "sensor_key", "left")
        .groupBy("latitude", "longitude")
        .agg(*totals.merge_aggregates(), calibrated_pm25.alias("calibrated_pm25"))
        .select(
            "latitude",
            "longitude",
            totals.rounded_mean().alias("pm25"),
            "calibrated_pm25",
        )
    )
