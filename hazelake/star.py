"""The star schema as five DataFrames, with the filters and joins shared by the analyses."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from hazelake.config import DAY, Box
from hazelake.functions.geo import CELL, ZONE, grid_cell_columns, in_box
from hazelake.functions.times import date_key, timestamp_literal


class Star:
    """The fact table and its four dimensions.

    The pollutant (three rows) and date (one row per day) dimensions are bounded and always
    broadcast. The sensor and location dimensions grow with the network, so Spark broadcasts them
    only if their size is below the broadcast threshold.

    Args:
        read_table: Returns a table by name. Listing a large table's files is slow, so each table
            is loaded lazily on first use.
        filed_by_date: Whether the fact table is partitioned by local date key, which enables
            partition pruning for filters on ``ts_utc``.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], filed_by_date: bool = False
    ) -> None:
        self.read = cache(read_table)
        self.filed_by_date = filed_by_date

    @classmethod
    def of(cls, **tables: DataFrame) -> "Star":
        """Create a star schema from the given DataFrames."""
        return cls(lambda name: tables[name])

    def replacing(self, **tables: DataFrame) -> "Star":
        """Return a copy with the given tables replaced, e.g. by a single batch of facts."""

        def read_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self.read(name)

        return Star(read_table, self.filed_by_date)

    @property
    def fact_measurement(self) -> DataFrame:
        """The fact table, with one row per pollutant, sensor and timestamp."""
        return self.read("fact_measurement")

    @property
    def dim_date(self) -> DataFrame:
        """The date dimension, containing the local dates loaded so far."""
        return self.read("dim_date")

    @property
    def dim_sensor(self) -> DataFrame:
        """The sensor dimension, with each sensor's first-seen attributes."""
        return self.read("dim_sensor")

    @property
    def dim_location(self) -> DataFrame:
        """The location dimension, with each location's first-seen attributes."""
        return self.read("dim_location")

    @property
    def dim_pollutant(self) -> DataFrame:
        """The pollutant dimension, including guideline values."""
        return self.read("dim_pollutant")

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.fact_measurement.sparkSession

    def facts(
        self, pollutant: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Return facts with their pollutant columns, optionally filtered by code and start time."""
        facts = self.fact_measurement
        pollutants = self.dim_pollutant
        if pollutant is not None:
            pollutants = pollutants.filter(col("pollutant_code") == pollutant)
        if since is not None:
            facts = facts.filter(col("ts_utc") >= timestamp_literal(since))
            if self.filed_by_date:
                # Pruning is safe: a local date is never more than one day behind the UTC date.
                facts = facts.filter(
                    col("date_key") >= date_key(lit(since.date() - DAY))
                )
        return facts.join(broadcast(pollutants), "pollutant_key")

    def from_date(self, start_date: date) -> "Star":
        """Return a copy limited to local dates on or after ``start_date`` and their facts."""
        dates = self.dim_date.filter(col("date") >= start_date)
        facts = self.fact_measurement.join(broadcast(dates), "date_key", "left_semi")
        return self.replacing(fact_measurement=facts, dim_date=dates)

    def outdoor_locations(self, box: Box | None = None, grid: int = ZONE) -> DataFrame:
        """Return the key, ID, coordinates and grid cell of locations known to be outdoors.

        Args:
            box: Bounding box to filter by. By default, all outdoor locations are returned,
                including those without coordinates.
            grid: The number of cells per degree.
        """
        locations = self.dim_location.filter(~col("indoor")).withColumns(
            grid_cell_columns(grid)
        )
        if box is not None:
            locations = locations.filter(in_box(col("latitude"), col("longitude"), box))
        return locations.select(
            "location_key", "location_id", "latitude", "longitude", *CELL
        )

    def with_dates(self, df: DataFrame) -> DataFrame:
        """Add ``local_date`` and ``is_weekend``, dropping rows with an unmatched ``date_key``."""
        dates = self.dim_date.select(
            "date_key", col("date").alias("local_date"), "is_weekend"
        )
        return df.join(broadcast(dates), "date_key")

    def with_sensor_ids(self, df: DataFrame) -> DataFrame:
        """Add ``sensor_id``, dropping rows with an unmatched ``sensor_key``."""
        return df.join(self.dim_sensor.select("sensor_key", "sensor_id"), "sensor_key")

    def with_location_ids(self, df: DataFrame) -> DataFrame:
        """Add ``location_id``, dropping rows with an unmatched ``location_key``."""
        return df.join(
            self.dim_location.select("location_key", "location_id"), "location_key"
        )

    def flattened(self) -> DataFrame:
        """Denormalize the facts by inner-joining all four dimensions."""
        return (
            self.with_dates(self.facts())
            .join(self.dim_sensor, "sensor_key")
            .join(self.dim_location, "location_key")
        )
