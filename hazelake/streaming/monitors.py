"""Streaming monitors for latest sensor values, guideline exceedance episodes and feed latency."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from hazelake import schemas
from hazelake.config import (
    DEFAULT_THRESHOLDS,
    FEED_WINDOW,
    HOUR,
    MICROSECOND,
    PM25,
    Thresholds,
)
from hazelake.functions.air import air_band, within_guideline
from hazelake.functions.parsing import parse_timestamp
from hazelake.functions.times import (
    hour_start,
    timestamp_literal,
    window_start,
    count_whole_periods,
)
from hazelake.operators.rules import is_plausible_value, time_error_code
from hazelake.operators.selection import DELIVERY_ORDER
from hazelake.operators.timelines import sessionize_periods
from hazelake.sources.running_totals import RunningTotals
from hazelake.sources.scratch import Scratch
from hazelake.sources.table import Table
from hazelake.streaming.live_table import LiveTable, hash_bucket

_SENSOR_BOARD_SCHEMA = schemas.struct(
    sensor_id=schemas.LONG,
    last_seen=schemas.TIMESTAMP_NTZ,
    location_id=schemas.LONG,
    pm25=schemas.DOUBLE,
    band=schemas.STRING,
    n_rows=schemas.LONG,
)
# The minimum of this struct is a sensor's latest row, with ties broken by earliest delivery.
_OBSERVATION_SCHEMA = schemas.struct(
    schemas.struct(age=schemas.LONG),
    [
        schemas.MEASUREMENT[name]
        for name in (*DELIVERY_ORDER, "ts_utc", "location_id", "value")
    ],
)
_EPISODE_SCHEMA = schemas.struct(
    location_id=schemas.LONG,
    started_at=schemas.TIMESTAMP_NTZ,
    ended_at=schemas.TIMESTAMP_NTZ,
    peak_value=schemas.DOUBLE,
    n_rows=schemas.LONG,
)
_DELAY_CATEGORIES = ("no_time", "future", "on_time", "late", "stale")
_DELAY_COUNT_COLUMNS = (
    "n_readings",
    *(f"n_{category}" for category in _DELAY_CATEGORIES),
)
_LATENESS_SCHEMA = schemas.struct(
    hour_start=schemas.TIMESTAMP_NTZ,
    **dict.fromkeys(_DELAY_COUNT_COLUMNS, schemas.LONG),
    day=schemas.DATE,
)


class SensorBoard(LiveTable):
    """Latest PM2.5 value, location and air quality band per sensor, streamed from silver.

    A late-arriving row never overwrites a newer one.
    """

    COLUMNS = ("sensor_id", "pollutant_code", *_OBSERVATION_SCHEMA.names[1:])

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 16) -> None:
        super().__init__(spark, folder)
        self._n_buckets = n_buckets
        self._board = RunningTotals(
            spark,
            f"{folder}/board",
            schemas.struct(
                _SENSOR_BOARD_SCHEMA, current=_OBSERVATION_SCHEMA, bucket=schemas.INT
            ),
            key=["sensor_id", "bucket"],
            partition_by="bucket",
            measures={"current": F.min, "n_rows": F.sum},
            derived={
                "last_seen": col("current.ts_utc"),
                "location_id": col("current.location_id"),
                "pm25": col("current.value"),
                "band": air_band(col("current.value")),
            },
        )

    def read(self) -> DataFrame:
        return self._board.read().select(_SENSOR_BOARD_SCHEMA.names)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_per_sensor = (
            batch_df.filter((col("pollutant_code") == PM25) & is_plausible_value())
            .withColumn(
                "age",
                count_whole_periods(
                    timestamp_literal(datetime.max) - col("ts_utc"), MICROSECOND
                ),
            )
            .groupBy("sensor_id", hash_bucket("sensor_id", self._n_buckets))
            .agg(
                F.min(struct(_OBSERVATION_SCHEMA.names)).alias("current"),
                count("*").alias("n_rows"),
            )
        )
        self._board.add(latest_per_sensor, batch_id)


class ExceedanceAlerts(LiveTable):
    """One alert per outdoor location and PM2.5 exceedance episode, streamed from silver.

    Values above the guideline that are at most ``max_gap`` apart form one episode, which raises an
    alert once it lasts ``min_duration``. All episodes are stored, partitioned by end date. Each
    batch is pre-aggregated into short periods, which are merged only with episodes within
    ``max_gap`` of them. A late row can therefore merge two episodes, while on-time rows never
    require reading older partitions.
    """

    COLUMNS = ("location_id", "pollutant_code", "indoor", "ts_utc", "value")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = HOUR,
        min_duration: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._min_duration = min_duration
        storage_schema = schemas.struct(
            _EPISODE_SCHEMA, batch_number=schemas.LONG, day=schemas.DATE
        )
        self._spells = Table(
            spark, f"{folder}/spells", storage_schema, "day", sort_by=["started_at"]
        )

    def read(self) -> DataFrame:
        meets_min_duration = col("ended_at") - col("started_at") >= lit(
            self._min_duration
        )
        return (
            self._spells.read().filter(meets_min_duration).select(_EPISODE_SCHEMA.names)
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            time_bounds = [F.min("started_at"), F.max("ended_at")]
            periods, (min_start, max_end) = scratch.stage_measuring(
                self._periods(batch_df), time_bounds
            )
            if min_start is None:
                return
            affected_df = self._touched_by(periods, min_start, max_end)
            affected_df, (latest_batch_id,) = scratch.stage_measuring(
                affected_df, [F.max("batch_number")]
            )
            # Rewrites are atomic, so any stored episode with this batch ID indicates a retry.
            if latest_batch_id == batch_id:
                return
            combined_df = affected_df.select(_EPISODE_SCHEMA.names).unionByName(periods)
            merged_df = sessionize_periods(combined_df, ["location_id"], self._max_gap)
            merged_df = merged_df.groupBy("location_id", "spell").agg(
                *_episode_merge_aggregates()
            )
            day = col("ended_at").cast(schemas.DATE).alias("day")
            updates_df = merged_df.select(
                *_EPISODE_SCHEMA.names, lit(batch_id).alias("batch_number"), day
            )
            # A null placeholder row overwrites a partition whose episodes all move to a later day.
            placeholders_df = affected_df.select("day").distinct()
            updates_df = updates_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
            updates_df, (affected_days,) = scratch.stage_measuring(
                updates_df, [collect_set("day")]
            )

            def replace_affected_episodes(existing_df: DataFrame) -> DataFrame:
                episodes = existing_df.filter(col("location_id").isNotNull())
                unchanged_df = episodes.join(
                    affected_df, ["location_id", "started_at"], "left_anti"
                )
                return unchanged_df.unionByName(updates_df)

            self._spells.rewrite(affected_days, replace_affected_episodes)

    def _periods(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate exceedances into one period per location and tumbling window.

        Windows are ``max_gap`` wide, so a window cannot contain two separate episodes.
        """
        is_outdoor_pm25 = (col("pollutant_code") == PM25) & ~col("indoor")
        exceedances = batch_df.filter(
            is_outdoor_pm25 & is_plausible_value() & ~within_guideline(col("value"))
        )
        single_row_periods = exceedances.selectExpr(
            "*",
            "ts_utc AS started_at",
            "ts_utc AS ended_at",
            "value AS peak_value",
            "1 AS n_rows",
        )
        by_window = single_row_periods.groupBy(
            "location_id", window_start(col("ts_utc"), self._max_gap)
        )
        return by_window.agg(*_episode_merge_aggregates()).select(_EPISODE_SCHEMA.names)

    def _touched_by(
        self, periods: DataFrame, min_start: datetime, max_end: datetime
    ) -> DataFrame:
        gap = lit(self._max_gap)
        padded_periods = periods.select(
            col("location_id").alias("place"),
            (col("started_at") - gap).alias("since"),
            (col("ended_at") + gap).alias("until"),
        )
        since = min_start - self._max_gap
        until = max_end + self._max_gap
        in_batch_range = (col("day") >= since.date()) & (
            col("started_at") <= timestamp_literal(until)
        )
        overlap_condition = expr(
            "location_id = place AND started_at <= until AND ended_at >= since"
        )
        return (
            self._spells.read()
            .filter(in_batch_range)
            .join(padded_periods, overlap_condition, "left_semi")
        )


class FeedLateness(LiveTable):
    """Counts streamed raw readings by arrival delay, per hour of their run's ``as_of`` timestamp.

    A reading is on time within the feed window and late after it. Readings whose timestamp the
    quality rules would reject are counted as stale or future instead.

    Args:
        runs: The known runs with their ``as_of``. Readings from other runs are ignored.
    """

    COLUMNS = ("run_id", "timestamp")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self._clocks = runs.select("run_id", "as_of")
        self._thresholds = thresholds
        self._counts = RunningTotals(
            spark,
            f"{folder}/counts",
            _LATENESS_SCHEMA,
            key=["hour_start", "day"],
            partition_by="day",
            measures=dict.fromkeys(_DELAY_COUNT_COLUMNS, F.sum),
        )

    def read(self) -> DataFrame:
        return self._counts.read().select("hour_start", *_DELAY_COUNT_COLUMNS)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        age = col("as_of") - col("ts_utc")
        fallback_category = when(age.isNull(), "no_time").when(
            age > lit(FEED_WINDOW), "late"
        )
        delay_category = coalesce(
            time_error_code(self._thresholds), fallback_category.otherwise("on_time")
        )
        hourly_counts = (
            batch_df.withColumn("ts_utc", parse_timestamp(col("timestamp")))
            .join(self._clocks, "run_id")
            .groupBy(hour_start(col("as_of")).alias("hour_start"))
            .agg(
                count("*").alias("n_readings"),
                *(
                    count_if(delay_category == name).alias(f"n_{name}")
                    for name in _DELAY_CATEGORIES
                ),
            )
            .withColumn("day", col("hour_start").cast(schemas.DATE))
        )
        self._counts.add(hourly_counts, batch_id)


def _episode_merge_aggregates() -> list[Column]:
    agg_functions = {
        "started_at": F.min,
        "ended_at": F.max,
        "peak_value": F.max,
        "n_rows": F.sum,
    }
    return [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]
