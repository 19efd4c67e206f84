"""Flatten nested readings into one typed row per measurement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, hour, lit, posexplode

from hazelake import schemas
from hazelake.config import LOCAL_TIMEZONE, POLLUTANT_CODES
from hazelake.functions.parsing import parse_flag, parse_number, parse_timestamp
from hazelake.functions.times import local_time

_OUTPUT_COLUMNS = [
    name for name in schemas.MEASUREMENT.names if name not in ("run_date", "as_of")
]


def normalize(
    readings: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    value_types: Sequence[str] = POLLUTANT_CODES,
) -> DataFrame:
    """Return one measurement per entry matching ``value_types``, with parsed numbers and local time.

    No validation happens here: unparseable values become null and are left to the quality rules.
    ``record_pos`` and ``value_pos`` preserve the feed order. Does not shuffle.
    """
    has_matching_entry = arrays_overlap(
        "sensordatavalues.value_type", lit(list(value_types))
    )
    entries = explode_entries(
        flatten_readings(readings.filter(has_matching_entry), timezone)
    )
    return (
        entries.filter(col("value_type").isin(*value_types))
        .withColumnRenamed("value_type", "pollutant_code")
        .select(_OUTPUT_COLUMNS)
    )


def flatten_readings(readings: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Flatten and parse the reading-level fields. A missing parent struct yields nulls."""
    flattened = readings.select(
        "run_id",
        "record_pos",
        col("id").alias("reading_id"),
        col("sensor.id").alias("sensor_id"),
        col("sensor.sensor_type.name").alias("sensor_model"),
        "sensor.sensor_type.manufacturer",
        col("location.id").alias("location_id"),
        parse_number(col("location.latitude")).alias("latitude"),
        parse_number(col("location.longitude")).alias("longitude"),
        parse_number(col("location.altitude")).alias("altitude"),
        parse_flag(col("location.indoor")).alias("indoor"),
        "location.country",
        parse_timestamp(col("timestamp")).alias("ts_utc"),
        "sensordatavalues",
    )
    local_ts = local_time(col("ts_utc"), timezone)
    return flattened.withColumns(
        {"local_date": local_ts.cast(schemas.DATE), "local_hour": hour(local_ts)}
    )


def explode_entries(readings: DataFrame) -> DataFrame:
    """Explode ``sensordatavalues`` into one row per entry of any type, with raw and parsed values."""
    entries = readings.select(
        "*", posexplode("sensordatavalues").alias("value_pos", "entry")
    )
    return entries.withColumns(
        {
            "measurement_id": col("entry.id"),
            "value_type": col("entry.value_type"),
            "raw_value": col("entry.value"),
            "value": parse_number(col("entry.value")),
        }
    ).drop("sensordatavalues", "entry")
