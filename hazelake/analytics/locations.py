"""Change detection for locations, since ``dim_location`` only stores first-seen values (SCD Type 0)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, row_number, struct

from hazelake.config import HOUR
from hazelake.functions.arithmetic import to_coordinate
from hazelake.functions.times import window_index
from hazelake.operators.selection import DELIVERY_ORDER, last_per_key

_LOCATION_ATTRIBUTES = ("latitude", "longitude", "indoor")


def drift(measurements: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return the locations whose latest coordinates or indoor flag differ from the dimension."""
    stored_names = {name: f"stored_{name}" for name in _LOCATION_ATTRIBUTES}
    stored_df = dim_location.select(
        "location_id", *_LOCATION_ATTRIBUTES
    ).withColumnsRenamed(stored_names)
    latest_df = _get_latest_reports(measurements)
    is_unchanged = struct(*_LOCATION_ATTRIBUTES).eqNullSafe(
        struct(*stored_names.values())
    )
    return stored_df.join(latest_df, "location_id").filter(~is_unchanged)


def history(measurements: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each location's coordinates and indoor flag.

    All reports are used, ordered by event time and then by delivery order. Each ``version`` is valid
    from ``valid_from`` (inclusive) to ``valid_until`` (exclusive), which is null for the current
    version. Changes are detected within each hour first, to avoid sorting all reports of a
    high-volume location in one partition.
    """
    order_cols = ("ts_utc", *DELIVERY_ORDER)
    attributes = struct(*_LOCATION_ATTRIBUTES)

    def filter_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_unchanged = attributes.eqNullSafe(lag(attributes).over(window))
        return df.withColumn("unchanged", is_unchanged).filter("NOT unchanged")

    reports_df = measurements.select(
        "location_id", *_normalized_location_columns(), *order_cols
    )
    hour_window = Window.partitionBy(
        "location_id", window_index(col("ts_utc"), HOUR)
    ).orderBy(*order_cols)
    location_window = Window.partitionBy("location_id").orderBy(*order_cols)
    return filter_changes(
        filter_changes(reports_df, hour_window), location_window
    ).select(
        "location_id",
        row_number().over(location_window).alias("version"),
        *_LOCATION_ATTRIBUTES,
        col("ts_utc").alias("valid_from"),
        lead("ts_utc").over(location_window).alias("valid_until"),
    )


def _get_latest_reports(measurements: DataFrame) -> DataFrame:
    reports_df = measurements.select(
        "location_id", *_LOCATION_ATTRIBUTES, *DELIVERY_ORDER
    )
    latest_df = last_per_key(reports_df, ["location_id"])
    return latest_df.select(
        "location_id",
        *_normalized_location_columns(),
        col("as_of").alias("reported_at"),
    )


def _normalized_location_columns() -> list[Column]:
    """Return the location attribute columns, with coordinates in the dimension's storage format."""
    coordinates = [
        to_coordinate(col(axis)).alias(axis) for axis in ("latitude", "longitude")
    ]
    return [*coordinates, col("indoor")]
