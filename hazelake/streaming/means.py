"""Streaming aggregates: hourly and daily per location, and a 24-hour sliding window per zone."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_add,
    when,
)

from hazelake import schemas
from hazelake.analytics import totals
from hazelake.config import PARIS, PM25, PM25_GUIDELINE, Box
from hazelake.functions.geo import CELL
from hazelake.operators.rules import is_plausible_value
from hazelake.plans.rollup import DailyRollup
from hazelake.sources.running_totals import RunningTotals
from hazelake.sources.scratch import Scratch
from hazelake.star import Star
from hazelake.streaming.live_table import LiveTable
from hazelake.streaming.memory import DedupKey, deduplicate_across_batches

_HOURLY_SCHEMA = schemas.struct(
    location_id=schemas.LONG,
    pollutant_code=schemas.STRING,
    hour_start=schemas.TIMESTAMP_NTZ,
    n_measurements=schemas.LONG,
    mean_value=schemas.DOUBLE,
    max_value=schemas.DOUBLE,
)
_SLIDING_WINDOW_SCHEMA = schemas.struct(
    cell_lat=schemas.INT,
    cell_lon=schemas.INT,
    window_start=schemas.TIMESTAMP_NTZ,
    **dict.fromkeys(totals.SUM_COLUMNS, schemas.LONG),
    pm25=schemas.DOUBLE,
    day=schemas.DATE,
)


class HourlyMeans(LiveTable):
    """Count, mean and maximum per location, pollutant and UTC hour, streamed from silver.

    A measurement redelivered with the same content is counted once, no matter how late it arrives.
    Streaming state for this would grow without bound, so seen keys are stored in a table
    partitioned by day instead. Each batch adds only its new measurements to the aggregates for
    their locations and hours.
    """

    COLUMNS = ("measurement_id", "location_id", "pollutant_code", "ts_utc", "value")
    _ARRIVAL = DedupKey(key=(*COLUMNS, "day"), day="day", time="ts_utc")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._means = RunningTotals(
            spark,
            f"{folder}/means",
            schemas.struct(_HOURLY_SCHEMA, value_sum=schemas.DOUBLE, day=schemas.DATE),
            key=["location_id", "pollutant_code", "hour_start", "day"],
            partition_by="day",
            measures={"n_measurements": F.sum, "value_sum": F.sum, "max_value": F.max},
            derived={"mean_value": col("value_sum") / col("n_measurements")},
        )

    def read(self) -> DataFrame:
        return self._means.read().select(_HOURLY_SCHEMA.names)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        day = col("ts_utc").cast(schemas.DATE).alias("day")
        valid_df = (
            batch_df.filter(is_plausible_value()).select(*self.COLUMNS, day).distinct()
        )
        seen_keys_dir = f"{self.folder}/arrivals"
        with Scratch(self.spark) as scratch:
            new_df = deduplicate_across_batches(
                scratch.stage(valid_df), batch_id, self._ARRIVAL, seen_keys_dir, scratch
            )
            hourly_totals = new_df.groupBy(
                "location_id", "pollutant_code", totals.utc_hour(), "day"
            ).agg(
                count("*").alias("n_measurements"),
                F.sum("value").alias("value_sum"),
                F.max("value").alias("max_value"),
            )
            self._means.add(hourly_totals, batch_id)


class DailyTotals(LiveTable):
    """Updates a :class:`DailyRollup` from the fact stream, with one incremental load per batch.

    Args:
        get_star: Returns the current star schema, e.g. ``Lake.star``. Called for each batch so
            that new locations are included.
    """

    COLUMNS = ("location_key", "pollutant_key", "date_key", "value_ug_m3")

    def __init__(
        self, spark: SparkSession, folder: str, get_star: Callable[[], Star]
    ) -> None:
        super().__init__(spark, folder)
        self._star = get_star
        self._rollup = DailyRollup(spark, f"{folder}/totals")

    def read(self) -> DataFrame:
        return self._rollup.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rollup.add_facts(
            self._star().replacing(fact_measurement=batch_df), batch_id
        )


class SlidingZoneMeans(LiveTable):
    """Outdoor PM2.5 per zone in 24-hour windows starting every UTC hour, streamed from the facts.

    A built-in sliding window would replicate every fact 24 times. Instead, each batch is
    pre-aggregated by zone and hour, and only those totals are added to their 24 windows, so the
    query is stateless.

    Args:
        get_star: Returns the current star schema, e.g. ``Lake.star``. Called for each batch so
            that new locations are included.
    """

    COLUMNS = ("location_key", "pollutant_key", "value_ug_m3", "ts_utc")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_star: Callable[[], Star],
        box: Box = PARIS,
    ) -> None:
        super().__init__(spark, folder)
        self._star = get_star
        self._box = box
        self._means = RunningTotals(
            spark,
            f"{folder}/means",
            _SLIDING_WINDOW_SCHEMA,
            key=[*CELL, "window_start", "day"],
            partition_by="day",
            measures=dict.fromkeys(totals.SUM_COLUMNS, F.sum),
            derived={"pm25": totals.mean()},
        )

    def read(self) -> DataFrame:
        return self._means.read().select(
            *CELL, "window_start", "n_facts", "n_above", "pm25"
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        star = self._star().replacing(fact_measurement=batch_df)
        facts = star.facts(PM25)
        locations = star.outdoor_locations(self._box)
        exceeds_guideline = (col("value_ug_m3") > PM25_GUIDELINE).alias("above")
        hourly_totals = (
            totals.compute_partial_totals(
                facts, locations, [totals.utc_hour(), exceeds_guideline]
            )
            .withColumn("n_above", when(col("above"), col("n_facts")).otherwise(0))
            .groupBy(*CELL, "hour_start")
            .agg(*totals.merge_aggregates())
        )
        window_start = timestamp_add("HOUR", -col("age"), "hour_start")
        window_totals = (
            hourly_totals.withColumn("age", explode(sequence(lit(0), lit(23))))
            .withColumns(
                {"window_start": window_start, "day": window_start.cast(schemas.DATE)}
            )
            .select(*self._means.key, *self._means.measures)
        )
        self._means.add(window_totals, batch_id)
