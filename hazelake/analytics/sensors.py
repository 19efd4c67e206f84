"""Sensor health analytics: faults that single-run validation rules cannot detect."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from hazelake.analytics import totals
from hazelake.config import PM25, RULES
from hazelake.functions.geo import CELL
from hazelake.functions.times import timestamp_literal, seconds_between
from hazelake.operators.components import label_connected_components
from hazelake.operators.id_sets import find_duplicate_candidates
from hazelake.operators.medians import compute_exact_medians
from hazelake.operators.rules import is_rejected_by
from hazelake.operators.selection import join_aggregates
from hazelake.operators.timelines import find_constant_streaks, find_gaps
from hazelake.sources.scratch import Scratch, checkpoint
from hazelake.star import Star

# Floating-point tolerance, so a mean of exactly twice or half the median is not flagged as an outlier.
_ROUNDING_MARGIN = 1e-15


def find_outages(
    star: Star, as_of: datetime, gap_threshold: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Return each sensor's reporting gaps. ``resumed_at`` is null for a gap still open at ``as_of``."""
    gaps = find_gaps(
        star.fact_measurement, ["sensor_key"], "ts_utc", gap_threshold, until=as_of
    )
    end_ts = coalesce("gap_end", timestamp_literal(as_of))
    return star.with_sensor_ids(gaps).select(
        "sensor_id",
        col("gap_start").alias("last_seen"),
        col("gap_end").alias("resumed_at"),
        seconds_between(col("gap_start"), end_ts).alias("silent_seconds"),
    )


def stuck_stretches(
    star: Star,
    pollutant: str = PM25,
    at_least: timedelta = timedelta(hours=6),
    min_instants: int = 5,
) -> DataFrame:
    """Find streaks in which a sensor reported a constant value. Reporting gaps do not end a streak."""
    series = (
        star.facts(pollutant)
        .groupBy("sensor_key", "ts_utc")
        .agg(F.min("value_ug_m3").alias("stuck_value"))
    )
    streaks = find_constant_streaks(
        series, ["sensor_key"], "ts_utc", "stuck_value", at_least
    )
    return star.with_sensor_ids(
        streaks.filter(col("n_instants") >= min_instants)
    ).select("sensor_id", "started_at", "ended_at", "stuck_value", "n_instants")


def compare_to_zone_median(star: Star, pollutant: str = PM25) -> DataFrame:
    """Return each outdoor sensor's daily mean with the exact median of the daily means in its zone."""
    zone_day_cols = ["local_date", *CELL]
    locations = star.outdoor_locations().dropna(subset=CELL)
    means_by_key = (
        totals.compute_partial_totals(
            star.facts(pollutant), locations, ["sensor_key", "date_key"]
        )
        .groupBy("sensor_key", "date_key", *CELL)
        .agg(totals.mean(of=F.sum).alias("sensor_mean"))
    )
    enriched = star.with_sensor_ids(star.with_dates(means_by_key))
    means = checkpoint(enriched.select("sensor_id", *zone_day_cols, "sensor_mean"))
    return join_aggregates(
        means, compute_exact_medians(means, zone_day_cols, "sensor_mean"), zone_day_cols
    ).select(
        *means.columns,
        col("median").alias("zone_median"),
        col("n_values").alias("n_sensors"),
    )


def neighbour_outliers(
    star: Star, pollutant: str = PM25, factor: float = 2, min_sensors: int = 3
) -> DataFrame:
    """Find days when a sensor's mean is over ``factor`` times higher or lower than its zone's median."""
    mean = col("sensor_mean")
    median = col("zone_median")
    margin = F.abs(mean) * _ROUNDING_MARGIN
    too_high = mean - margin > median * factor
    too_low = mean + margin < median / factor
    return (
        compare_to_zone_median(star, pollutant)
        .filter(col("n_sensors") >= min_sensors)
        .withColumn("direction", when(too_high, "high").when(too_low, "low"))
        .dropna(subset=["direction"])
    )


def build_reliability_scorecard(star: Star, quarantine: DataFrame) -> DataFrame:
    """Return per-sensor counts of loaded measurements and of measurements rejected by each rule."""
    counts_by_key = _count_distinct_measurements(star)
    loaded = star.dim_sensor.join(counts_by_key, "sensor_key", "left").select(
        "sensor_id", "n_loaded"
    )
    rule_counts = [count_if(is_rejected_by(rule)).alias(f"n_{rule}") for rule in RULES]
    rejected = (
        quarantine.dropna(subset=["sensor_id"])
        .groupBy("sensor_id")
        .agg(count("*").alias("n_rejected"), *rule_counts)
    )
    reject_share = try_divide("n_rejected", col("n_loaded") + col("n_rejected"))
    return (
        loaded.join(rejected, "sensor_id", "full")
        .fillna(0)
        .withColumn("reject_share", reject_share)
    )


def station_lineage(star: Star) -> DataFrame:
    """Assign each sensor to a family, a connected component of the sensor-location graph.

    Relocations and replacements link sensors and locations. ``family_id`` is the minimum sensor ID.
    """
    key_pairs = star.fact_measurement.select("sensor_key", "location_key").distinct()
    id_pairs = star.with_location_ids(star.with_sensor_ids(key_pairs))
    with Scratch(star.spark) as scratch:
        links = scratch.stage(
            id_pairs.select(col("sensor_id").alias("node"), "location_id")
        )
        # Link each location's sensors to its minimum sensor ID to avoid generating all pairs.
        min_nodes = links.groupBy("location_id").agg(F.min("node").alias("b"))
        edges = join_aggregates(links, min_nodes, ["location_id"]).withColumnRenamed(
            "node", "a"
        )
        labelled = scratch.stage(label_connected_components(links, edges, scratch))
        families = labelled.groupBy("component").agg(
            F.min("node").alias("family_id"),
            count_distinct("node").alias("n_sensors"),
            count_distinct("location_id").alias("n_locations"),
        )
        members = labelled.select(
            col("node").alias("sensor_id"), "component"
        ).distinct()
        return checkpoint(
            join_aggregates(members, families, ["component"]).drop("component")
        )


def _count_distinct_measurements(star: Star) -> DataFrame:
    """Compute ``n_loaded`` per ``sensor_key``: the fact count minus the rare duplicate measurement IDs."""
    facts = star.fact_measurement
    n_duplicates = (count("*") - count_distinct("measurement_id")).alias("n_surplus")
    with Scratch(star.spark) as scratch:
        candidates = find_duplicate_candidates(facts, ["measurement_id"], scratch)
        duplicate_counts = checkpoint(
            candidates.groupBy("sensor_key").agg(n_duplicates)
        )
    counts = (
        facts.groupBy("sensor_key")
        .count()
        .join(duplicate_counts, "sensor_key", "left")
        .fillna(0)
    )
    return counts.select(
        "sensor_key", (col("count") - col("n_surplus")).alias("n_loaded")
    )
