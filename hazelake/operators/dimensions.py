"""Build new dimension rows. Members keep their first-seen attributes (SCD Type 0)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
)

from hazelake import schemas
from hazelake.config import POLLUTANTS
from hazelake.functions.arithmetic import to_amount, to_coordinate
from hazelake.functions.times import calendar_attributes
from hazelake.operators.selection import (
    DELIVERY_ORDER,
    first_per_key,
    unique_row_number,
)


def find_missing_pollutants(dim_pollutant: DataFrame) -> DataFrame:
    """Return the standard pollutants missing from the dimension, with keys above its maximum."""
    seed_rows = [
        struct(
            lit(key_offset).alias("number"),
            lit(code).alias("pollutant_code"),
            lit(label).alias("label"),
            lit(limit).cast(schemas.AMOUNT).alias("who_24h_limit"),
        )
        for key_offset, (code, label, limit) in enumerate(POLLUTANTS, start=1)
    ]
    existing_df = dim_pollutant.agg(
        collect_set("pollutant_code").alias("codes"),
        coalesce(F.max("pollutant_key"), lit(0)).alias("highest_key"),
    )
    return (
        existing_df.select("*", inline(array(*seed_rows)))
        .filter(~array_contains("codes", col("pollutant_code")))
        .withColumn("pollutant_key", col("highest_key") + col("number"))
        .select(schemas.DIM_POLLUTANT.names)
    )


def new_dates(measurements: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return rows for local dates missing from the dimension, with their first-seen ``run_id``."""
    dates_df = _find_new_members(
        measurements.withColumnRenamed("local_date", "date"), dim_date, "date"
    )
    return dates_df.withColumns(calendar_attributes(col("date")))


def new_sensors(measurements: DataFrame, dim_sensor: DataFrame) -> DataFrame:
    """Return rows for sensors missing from the dimension, with their first-seen ``run_id``."""
    attribute_cols = ("sensor_model", "manufacturer")
    sensors_df = _find_new_members(
        measurements, dim_sensor, "sensor_id", *attribute_cols
    )
    return sensors_df.withColumn(
        "sensor_key", _next_surrogate_key(dim_sensor, "sensor_key", "sensor_id")
    )


def new_locations(measurements: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return rows for locations missing from the dimension, with their first-seen ``run_id``."""
    attribute_cols = ("latitude", "longitude", "altitude", "indoor", "country")
    return _find_new_members(
        measurements, dim_location, "location_id", *attribute_cols
    ).withColumns(
        {
            "location_key": _next_surrogate_key(
                dim_location, "location_key", "location_id"
            ),
            "latitude": to_coordinate(col("latitude")),
            "longitude": to_coordinate(col("longitude")),
            "altitude": to_amount(col("altitude")),
        }
    )


def _find_new_members(
    measurements: DataFrame,
    dimension_df: DataFrame,
    natural_key: str,
    *attribute_cols: str
) -> DataFrame:
    candidates_df = measurements.select(natural_key, *attribute_cols, *DELIVERY_ORDER)
    first_seen_df = first_per_key(candidates_df, [natural_key]).select(
        natural_key, *attribute_cols, "run_id"
    )
    return first_seen_df.join(dimension_df, natural_key, "left_anti")


def _next_surrogate_key(
    dimension_df: DataFrame, surrogate_key: str, natural_key: str
) -> Column:
    max_key = dimension_df.agg(coalesce(F.max(surrogate_key), lit(0))).scalar()
    return max_key + unique_row_number(natural_key)
