"""Humidity bias analysis. Optical sensors count water droplets as particles, inflating readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, regr_intercept, regr_slope, when

from hazelake.config import PM25
from hazelake.operators.normalize import normalize
from hazelake.operators.rules import ROW_KEY, is_plausible_value
from hazelake.operators.timelines import find_nearest_values
from hazelake.sources.scratch import checkpoint

_EVENT_COLUMNS = (*ROW_KEY, "sensor_model", "location_id", "ts_utc", "value")


def with_humidity(
    readings: DataFrame, tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Join plausible PM2.5 measurements to the humidity reading nearest in time.

    The humidity comes from a separate climate sensor at the same location, and from any run.
    ``humidity`` and ``humidity_ts`` are null if there is no match within ``tolerance``.
    """
    value = col("value")
    is_pm25 = col("pollutant_code") == PM25
    # The events are used twice, so checkpoint them to read and parse the feed only once.
    events_df = checkpoint(
        normalize(readings, value_types=[PM25, "humidity"])
        .filter(when(is_pm25, is_plausible_value()).otherwise(value.between(0, 100)))
        .dropna(subset=["location_id", "ts_utc"])
        .select(*_EVENT_COLUMNS, when(~is_pm25, value).alias("humidity"))
    )
    nearest_humidity_df = find_nearest_values(
        events_df, ["location_id"], "ts_utc", "humidity", tolerance
    )
    pm25_df = events_df.filter(col("humidity").isNull()).drop("humidity")
    return pm25_df.join(nearest_humidity_df, ["location_id", "ts_utc"], "left")


def humidity_effect(readings: DataFrame) -> DataFrame:
    """Fit a linear regression of ln(1 + PM2.5) on humidity (as a fraction) per sensor model.

    The slope and intercept are null unless both variables have at least two distinct values.
    """
    x, y = col("humidity") / 100, log1p("value")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return (
        with_humidity(readings)
        .dropna(subset=["humidity", "sensor_model"])
        .groupBy("sensor_model")
        .agg(
            count("*").alias("n_pairs"),
            when(has_variance, regr_intercept(y, x)).alias("intercept"),
            when(has_variance, regr_slope(y, x)).alias("slope"),
        )
    )
