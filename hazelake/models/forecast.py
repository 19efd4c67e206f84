"""Forecast next-hour PM2.5 for each outdoor location.

A single sensor's previous hourly mean is noisy, so a log-linear model combines it with the
network-wide mean, the location's rolling offset from that mean, and the time of day.
"""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, cos, first, hour, lit, sin

from hazelake.analytics import totals
from hazelake.config import HOUR, LOCAL_TIMEZONE, PM25
from hazelake.functions.arithmetic import log_level, trailing_sum
from hazelake.functions.times import timestamp_literal, local_time, window_index
from hazelake.models.training import (
    RIDGE_PENALTY,
    build_vector_assembler,
    build_sql_transformer,
)
from hazelake.sources.scratch import checkpoint
from hazelake.star import Star

_OFFSET_HOURS = (6, 24, 168)
_CYCLES_PER_DAY = (1, 2, 3)

# No stored value exceeds e ** 28, so forecasts are clipped to that bound.
_MAX_LOG_LEVEL = 28

FEATURES = (
    "log_previous",
    "log_network",
    *(f"offset_{hours}h" for hours in _OFFSET_HOURS),
    *(
        f"{func_name}_{cycles}"
        for cycles in _CYCLES_PER_DAY
        for func_name in ("sin", "cos")
    ),
)


def build_hourly_features(star: Star, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Build one feature row per location and ``hour_start`` whose previous hour has facts.

    Features use only facts from before ``hour_start``. ``actual`` is the target hour's mean, or
    null if that hour has no facts, such as the upcoming hour.
    """
    hourly_df = totals.compute_hourly_totals(star, PM25).select(
        "location_id",
        (col("hour_start") + lit(HOUR)).alias("hour_start"),
        totals.mean().alias("previous"),
        log_level(totals.mean()).alias("log_previous"),
    )
    network_df = (
        hourly_df.groupBy("hour_start")
        .agg(avg("log_previous").alias("log_network"))
        .withColumn("hour_number", window_index(col("hour_start"), HOUR))
        .withColumns(_time_of_day_features(timezone))
    )
    location_window = Window.partitionBy("location_id").orderBy("hour_number")
    offset = col("log_previous") - col("log_network")
    one = lit(1)
    rolling_offsets = {
        f"offset_{hours}h": trailing_sum(offset, location_window, hours)
        / trailing_sum(one, location_window, hours)
        for hours in _OFFSET_HOURS
    }
    actual = first("previous").over(location_window.rangeBetween(1, 1))
    # Safe to broadcast: one row per hour regardless of location count, about 2 MB for ten years.
    return (
        hourly_df.join(broadcast(network_df), "hour_start")
        .withColumns({"actual": actual, **rolling_offsets})
        .select("location_id", "hour_start", "previous", "actual", *FEATURES)
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit on the rows with a non-null ``actual`` and save the model.

    If there are no such rows, save a naive baseline that predicts ``previous``.
    """
    train_df = features.dropna(subset=["actual"]).withColumn(
        "label", log_level(col("actual"))
    )
    if train_df.isEmpty():
        model = PipelineModel(
            [build_sql_transformer("greatest(previous, 0)", "predicted")]
        )
    else:
        regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        inverse_log = build_sql_transformer(
            f"expm1(least(greatest(prediction, 0), {_MAX_LOG_LEVEL}))", "predicted"
        )
        model = Pipeline(
            stages=[build_vector_assembler(FEATURES), regression, inverse_log]
        ).fit(train_df)
    model.save(model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's forecast as ``predicted``, with ``previous`` and ``actual``."""
    scored_df = PipelineModel.load(model_path).transform(features)
    return scored_df.select(
        "location_id", "hour_start", "previous", "actual", "predicted"
    )


def backtest(star: Star, train_until: datetime, model_path: str) -> DataFrame:
    """Train on the hours before ``train_until`` and forecast the remaining labelled hours."""
    labelled_df = checkpoint(build_hourly_features(star).dropna(subset=["actual"]))
    is_train = col("hour_start") < timestamp_literal(train_until)
    train(labelled_df.filter(is_train), model_path)
    return predict(labelled_df.filter(~is_train), model_path)


def _time_of_day_features(timezone: str) -> dict[str, Column]:
    """Encode the local hour as Fourier terms so that a linear model can fit rush-hour peaks."""
    angle = hour(local_time(col("hour_start"), timezone)) * (math.tau / 24)
    trig_funcs = {"sin": sin, "cos": cos}
    return {
        f"{name}_{cycles}": func(angle * cycles)
        for cycles in _CYCLES_PER_DAY
        for name, func in trig_funcs.items()
    }
