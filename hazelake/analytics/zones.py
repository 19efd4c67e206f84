"""Spatial air quality analytics: zone rankings, coverage, nearest clean points and hotspots."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    rank,
    row_number,
    sequence,
    when,
)

from hazelake.analytics import totals
from hazelake.analytics.dashboard import location_means
from hazelake.config import WEEK, Box, Scope
from hazelake.functions.air import who_guideline, within_guideline
from hazelake.functions.geo import BLOCK, CELL, cell_index
from hazelake.functions.times import timestamp_literal
from hazelake.operators.components import label_connected_components
from hazelake.operators.nearest import join_nearest_points
from hazelake.operators.selection import join_aggregates
from hazelake.schemas import INT
from hazelake.sources.scratch import Scratch, checkpoint
from hazelake.star import Star

# Offsets to four of a cell's eight neighbours. Edges are undirected, so the other four are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def weekly_zone_ranking(star: Star, scope: Scope) -> DataFrame:
    """Rank zones by last week's mean and include the previous week's mean. Ties share a rank."""
    group_cols = [
        "sensor_key",
        (col("ts_utc") >= timestamp_literal(scope.last_week)).alias("recent"),
    ]
    weekly_totals = (
        totals.compute_scope_totals(star, scope, scope.last_week - WEEK, group_cols)
        .groupBy(*CELL, "recent")
        .agg(*totals.merge_aggregates(), count_distinct("sensor_key").alias("sensors"))
        .withColumn("level", totals.rounded_mean())
    )
    is_recent = col("recent")
    zones = (
        weekly_totals.groupBy(*CELL)
        .agg(
            F.max(when(is_recent, col("level"))).alias("pm25"),
            F.max(when(is_recent, col("sensors"))).alias("active_sensors"),
            F.max(when(~is_recent, col("level"))).alias("previous_pm25"),
        )
        .dropna(subset=["pm25"])
    )
    # The unpartitioned window runs in a single task. The zone count is bounded by the bounding box
    # (77 for Paris), regardless of data volume.
    zone_rank = rank().over(Window.orderBy("pm25")).alias("zone_rank")
    return zones.select(*CELL, "pm25", "active_sensors", zone_rank, "previous_pm25")


def zone_hour_ranking(star: Star, scope: Scope) -> DataFrame:
    """Rank each zone's local hours by last week's mean, lowest first; flag those above the guideline."""
    rank_window = Window.partitionBy(*CELL).orderBy(totals.mean(), "local_hour")
    return (
        totals.compute_scope_totals(star, scope, scope.last_week, ["local_hour"])
        .groupBy(*CELL, "local_hour")
        .agg(*totals.merge_aggregates())
        .select(
            *CELL,
            "local_hour",
            "n_facts",
            totals.rounded_mean().alias("pm25"),
            row_number().over(rank_window).alias("hour_rank"),
            (~within_guideline(totals.rounded_mean(), scope.pollutant)).alias("avoid"),
        )
    )


def coverage_grid(star: Star, scope: Scope) -> DataFrame:
    """Classify each block in the bounding box as ``active`` (last 24 hours), ``silent`` or ``no_data``."""
    active_sensor = when(
        col("last_seen") >= timestamp_literal(scope.last_day), col("sensor_key")
    )
    block_activity = (
        totals.compute_scope_totals(star, scope, None, ["sensor_key"], grid=BLOCK)
        .groupBy(*CELL)
        .agg(
            count_distinct(active_sensor).alias("active_sensors"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    coverage = (
        when(col("active_sensors") > 0, "active")
        .when(col("last_seen").isNotNull(), "silent")
        .otherwise("no_data")
    )
    return (
        _build_block_grid(star, scope.box)
        .join(block_activity, list(CELL), "left")
        .fillna(0, ["active_sensors"])
        .withColumn("coverage", coverage)
    )


def nearest_clean_points(star: Star, scope: Scope) -> DataFrame:
    """Match each map point above the guideline to the nearest point that meets the guideline."""
    with Scratch(star.spark) as scratch:
        points = scratch.stage(location_means(star, scope))
        is_clean = within_guideline(col("pm25"), scope.pollutant)
        matched = join_nearest_points(
            points.filter(~is_clean), points.filter(is_clean), scratch
        )
        nearest_cols = [
            col("nearest")[name].alias(f"clean_{name}") for name in points.columns
        ]
        return checkpoint(matched.select(*points.columns, *nearest_cols, "distance_m"))


def pollution_hotspots(star: Star, scope: Scope, limit: int | None = None) -> DataFrame:
    """Find blocks whose mean last week exceeded ``limit`` and cluster adjacent ones into hotspots.

    Hotspots cover the whole sensor network and are not clipped to the scope's bounding box. Each is
    identified by its block with the lowest cell index. ``limit`` defaults to the pollutant's guideline.
    """
    locations = star.outdoor_locations(grid=BLOCK).dropna(subset=CELL)
    polluted_blocks = (
        totals.compute_partial_totals(
            star.facts(scope.pollutant, scope.last_week), locations
        )
        .groupBy(*CELL)
        .agg(*totals.merge_aggregates())
        .filter(
            totals.is_mean_above(
                who_guideline(scope.pollutant) if limit is None else limit
            )
        )
        .select(*CELL, totals.mean().alias("pm25"), cell_index().alias("node"))
    )
    with Scratch(star.spark) as scratch:
        blocks = scratch.stage(polluted_blocks)
        neighbour = explode(
            array(*(cell_index(*offset) for offset in _FORWARD_NEIGHBOURS))
        )
        edges = blocks.select(col("node").alias("a"), neighbour.alias("b")).join(
            blocks.select(col("node").alias("b")), "b", "left_semi"
        )
        labelled = scratch.stage(label_connected_components(blocks, edges, scratch))
        hotspots = labelled.groupBy("component").agg(
            min_by("cell_lat", "node").alias("hotspot_lat"),
            min_by("cell_lon", "node").alias("hotspot_lon"),
            count("*").alias("hotspot_cells"),
        )
        hotspot_blocks = join_aggregates(labelled, hotspots, ["component"])
        return checkpoint(hotspot_blocks.drop("component", "node"))


def _build_block_grid(star: Star, box: Box) -> DataFrame:
    south, north, west, east = (
        math.floor(bound * BLOCK)
        for bound in (box.south, box.north, box.west, box.east)
    )
    return star.spark.range(south, north + 1).select(
        col("id").cast(INT).alias("cell_lat"),
        explode(sequence(lit(west), lit(east))).alias("cell_lon"),
    )
