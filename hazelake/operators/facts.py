"""Transform validated measurements into fact table rows."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, raise_error, when

from hazelake import schemas
from hazelake.config import LOADED
from hazelake.functions.arithmetic import to_amount
from hazelake.operators.id_sets import find_existing_ids
from hazelake.operators.rules import ROW_KEY
from hazelake.operators.selection import (
    DELIVERY_ORDER,
    first_per_key,
    count_rows_by_key,
)
from hazelake.star import Star

DIMENSION_KEYS = ("date_key", "sensor_key", "location_key", "pollutant_key")

# Grain of the fact table: sensor, timestamp and pollutant.
GRAIN = ("sensor_key", "ts_utc", "pollutant_key")

_FACT_INPUT_COLUMNS = (
    "measurement_id",
    "local_date",
    "local_hour",
    "sensor_id",
    "location_id",
    "pollutant_code",
    "value",
    "ts_utc",
)


def find_unloadable_runs(
    measurements: DataFrame, dim_pollutant: DataFrame
) -> DataFrame:
    """Return runs with an unknown pollutant or an out-of-range value, and their ``problem``.

    These runs fail as a whole to prevent partial loads.
    """
    pollutants = broadcast(dim_pollutant.select("pollutant_code", "pollutant_key"))
    is_unknown = col("pollutant_key").isNull()
    is_out_of_range = to_amount(col("value")).isNull()
    problem = when(is_unknown, "unknown pollutant").when(
        is_out_of_range, "value out of range"
    )
    return (
        measurements.join(pollutants, "pollutant_code", "left")
        .filter(is_unknown | is_out_of_range)
        .groupBy("run_id")
        .agg(F.min(problem).alias("problem"))
    )


def deduplicate_by_measurement_id(
    df: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Keep the first delivery of each ``measurement_id``, excluding ids in ``history`` if given.

    Only the id is compared: revised values are ignored, and the same grain with a new id is kept.
    """
    deduplicated = first_per_key(df, ["measurement_id"])
    if history is None:
        return deduplicated
    return deduplicated.join(
        find_existing_ids(df, history, "measurement_id"), "measurement_id", "left_anti"
    )


def select_new_measurements(
    measurements: DataFrame, fact_measurement: DataFrame | None
) -> DataFrame:
    """Return the measurements to insert, with only the columns needed to build facts."""
    deliveries = measurements.select(*_FACT_INPUT_COLUMNS, *DELIVERY_ORDER)
    return deduplicate_by_measurement_id(deliveries, fact_measurement).select(
        *_FACT_INPUT_COLUMNS, "run_id"
    )


def with_dimension_keys(measurements: DataFrame, star: Star) -> DataFrame:
    """Add the four dimension keys. A key is null if its dimension has no matching member."""
    dates = star.dim_date.select(col("date").alias("local_date"), "date_key")
    pollutants = star.dim_pollutant.select("pollutant_code", "pollutant_key")
    return (
        measurements.join(broadcast(dates), "local_date", "left")
        .join(broadcast(pollutants), "pollutant_code", "left")
        .join(star.dim_sensor.select("sensor_id", "sensor_key"), "sensor_id", "left")
        .join(
            star.dim_location.select("location_id", "location_key"),
            "location_id",
            "left",
        )
    )


def to_facts(measurements: DataFrame, star: Star) -> DataFrame:
    """Convert measurements to facts. A missing dimension member raises rather than drops the row."""
    required_keys = {
        key: coalesce(key, raise_error(f"found no {key}; load the dimensions first"))
        for key in DIMENSION_KEYS
    }
    return (
        with_dimension_keys(measurements, star)
        .withColumns({**required_keys, "value_ug_m3": to_amount(col("value"))})
        .select(schemas.FACT_MEASUREMENT.names)
    )


def summarize_load(
    measurements: DataFrame, inserted: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Return ``status``, ``n_inserted`` and ``n_ignored`` for each run in a load.

    Each extra keyword argument adds a column of that name with the DataFrame's row count per run.
    """
    return count_rows_by_key(
        "run_id", n_offered=measurements, n_inserted=inserted, **extra_tables
    ).select(
        "run_id",
        lit(LOADED).alias("status"),
        "n_inserted",
        (col("n_offered") - col("n_inserted")).alias("n_ignored"),
        *extra_tables,
    )


def preview_load(measurements: DataFrame, star: Star) -> DataFrame:
    """Dry-run a load: look up each measurement's dimension keys and flag ids already loaded."""
    loaded_ids = find_existing_ids(
        measurements, star.fact_measurement, "measurement_id"
    )
    has_all_keys = reduce(and_, (col(key).isNotNull() for key in DIMENSION_KEYS))
    return (
        with_dimension_keys(measurements, star)
        .withColumn("keys_found", has_all_keys)
        .join(
            loaded_ids.withColumn("already_loaded", lit(True)), "measurement_id", "left"
        )
        .fillna(False, ["already_loaded"])
        .select(
            *ROW_KEY, "measurement_id", *DIMENSION_KEYS, "keys_found", "already_loaded"
        )
    )
