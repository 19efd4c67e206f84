"""Gap detection, sessionization and nearest-timestamp matching for time series.

A window over an entire series would sort a high-volume sensor's history in one task. These operators
bucket by time first, so each window covers either a single bucket or one aggregate per bucket.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from hazelake.functions.times import timestamp_literal, window_index, window_start


def find_gaps(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    longer_than: timedelta,
    until: datetime | None = None,
) -> DataFrame:
    """Return the gaps between consecutive timestamps per key, as ``gap_start`` and ``gap_end``.

    If ``until`` is given, the trailing gap up to that time also counts, with a null ``gap_end``.
    """
    # A qualifying gap cannot fit in a bucket this wide, so each bucket's min and max are enough.
    buckets = df.groupBy(*key, window_start(col(time_column), longer_than)).agg(
        F.min(time_column).alias("earliest"), F.max(time_column).alias("gap_start")
    )
    gap_end = lead("earliest").over(Window.partitionBy(*key).orderBy("earliest"))
    effective_end = (
        col("gap_end")
        if until is None
        else coalesce("gap_end", timestamp_literal(until))
    )
    gaps = buckets.select(*key, "gap_start", gap_end.alias("gap_end"))
    return gaps.filter(effective_end - col("gap_start") > lit(longer_than))


def sessionize_periods(
    periods: DataFrame, key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a session id, ``spell``, shared by consecutive periods at most ``max_gap`` apart.

    ``periods`` must have ``started_at`` and ``ended_at`` and be pre-aggregated to a few rows per
    key and time bucket, such as an hour. Periods may overlap.
    """
    key_window = Window.partitionBy(*key).orderBy("started_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = col("started_at") - F.max("ended_at").over(preceding_window)
    flagged = periods.withColumn("spell", gap > lit(max_gap))
    return flagged.withColumn("spell", count_if("spell").over(key_window))


def find_constant_streaks(
    series: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_column: str,
    min_duration: timedelta,
) -> DataFrame:
    """Return maximal streaks of equal values whose timestamps span at least ``min_duration``.

    ``series`` must have one row per key and timestamp. The result contains the key, the value,
    ``started_at``, ``ended_at`` and ``n_instants``.
    """
    bucket_window = Window.partitionBy(*key, "slot")
    # A bucket's interior segments are too short to qualify and cannot extend into adjacent buckets.
    boundary_segments = (
        series.withColumn("slot", window_start(col(time_column), min_duration))
        .withColumn(
            "changed",
            col(value_column)
            != lag(value_column).over(bucket_window.orderBy(time_column)),
        )
        .withColumn(
            "piece", count_if("changed").over(bucket_window.orderBy(time_column))
        )
        .withColumn("last_piece", F.max("piece").over(bucket_window))
        .filter("piece IN (0, last_piece)")
        .groupBy(*key, "slot", "piece", value_column)
        .agg(
            F.min(time_column).alias("started_at"),
            F.max(time_column).alias("ended_at"),
            count("*").alias("n_instants"),
        )
    )
    key_window = Window.partitionBy(*key).orderBy("started_at")
    is_streak_start = (col("piece") > 0) | (
        col(value_column) != lag(value_column).over(key_window)
    )
    return (
        boundary_segments.withColumn("starts_anew", is_streak_start)
        .withColumn("stretch", count_if("starts_anew").over(key_window))
        .groupBy(*key, "stretch", value_column)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_instants").alias("n_instants"),
        )
        .filter(col("ended_at") - col("started_at") >= lit(min_duration))
        .drop("stretch")
    )


def find_nearest_values(
    events: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return the nearest non-null value in time for each key and timestamp with a null value.

    The match's timestamp is returned as ``<value_column>_ts``. Ties go to the earlier timestamp,
    then the largest value. Timestamps with no match within ``tolerance`` are omitted. Avoids a
    self-join by forward-filling and backward-filling over the distinct timestamps.
    """
    timestamps = events.groupBy(*key, time_column).agg(
        F.max(value_column).alias(value_column),
        bool_or(col(value_column).isNull()).alias("asked"),
    )

    # Replicate timestamps near a bucket boundary into the adjacent bucket.
    ts = col(time_column)
    max_offset = lit(tolerance)
    bucket_width = tolerance * 24
    buckets = sequence(
        window_index(ts - max_offset, bucket_width),
        window_index(ts + max_offset, bucket_width),
    )
    bucket_window = Window.partitionBy(*key, "slot")
    candidate = when(
        col(value_column).isNotNull(), struct(ts.alias("at"), value_column)
    )
    filled = timestamps.withColumn("slot", explode(buckets)).withColumns(
        {
            "before": last(candidate, ignorenulls=True).over(bucket_window.orderBy(ts)),
            "after": last(candidate, ignorenulls=True).over(
                bucket_window.orderBy(ts.desc())
            ),
        }
    )

    before, after = col("before"), col("after")
    nearest = when(after.at - ts < ts - before.at, after).otherwise(
        coalesce(before, after)
    )
    return (
        filled.filter(col("asked") & (col("slot") == window_index(ts, bucket_width)))
        .select(
            *key,
            time_column,
            nearest.at.alias(f"{value_column}_ts"),
            nearest[value_column].alias(value_column),
        )
        .filter(F.abs(col(f"{value_column}_ts") - ts) <= max_offset)
    )
