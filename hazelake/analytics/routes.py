"""Recommend running routes and start times that minimise particulate exposure.

A request gives a start node and a reach: the straight-line distance to get from the start before
turning back. Exposure is concentration times distance run. An edge is usable at a given hour only
if both endpoints are inside the bounding box, in grid blocks that were measured at that hour of the
day during the last week, because missing data does not imply clean air.

Nearby start nodes in the same connected component are batched into a search *area*. Each area is
joined to the edges within its reach, once for all hours, and to the concentrations of their blocks.
Candidate routes stay local to the area's task, and only the best are returned. The number of start
nodes per area is bounded, and a start node shared by many requests is searched only once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    cos,
    degrees,
    explode,
    format_string,
    greatest,
    least,
    lit,
    radians,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hazelake.analytics import totals
from hazelake.config import Scope
from hazelake.functions.air import air_band
from hazelake.functions.arithmetic import rounded_ratio
from hazelake.functions.geo import (
    BLOCK,
    CELL,
    EARTH_RADIUS_M,
    ZONE,
    cell_index,
    grid_cell_columns,
    in_box,
)
from hazelake.operators import way_search
from hazelake.operators.components import label_connected_components
from hazelake.operators.selection import join_aggregates
from hazelake.schemas import DOUBLE, LONG
from hazelake.session import get_shuffle_partitions
from hazelake.sources.scratch import Scratch, checkpoint
from hazelake.star import Star

_STARTS_PER_AREA = 64
_AXES = ("latitude", "longitude")
# Concentrations are integer thousandths of a µg/m³, so that equal-cost routes tie exactly.
_LEVEL_SCALE = 1000


def recommend_routes(
    star: Star,
    scope: Scope,
    segments: DataFrame,
    requests: DataFrame,
    hours: Iterable[int] = range(24),
) -> DataFrame:
    """Return one row per request with the start hour and route that minimise exposure.

    ``status`` is ``recommended``, ``no_measured_route`` or, if the request lacks a start node or a
    positive reach, ``invalid_request``. ``route`` is a WKT linestring up to the turnaround point.
    ``length_km`` and ``exposure`` (µg/m³ times km) cover the round trip, and ``pm25`` is the mean
    concentration along it. Data coverage is reported by ``min_facts``, the lowest fact count of any
    block on the route at that hour, and ``n_hours``, the number of start hours that could be compared.
    """
    is_valid = col("start_node").isNotNull() & (col("reach_m") > 0)
    with Scratch(star.spark) as scratch:
        levels_df = compute_block_levels(star, scope, hours)
        valid_df = requests.where(is_valid).select("start_node", "reach_m")
        routes_df = scratch.stage(
            find_min_exposure_routes(
                build_edges(segments, scope), levels_df, valid_df, scratch
            )
        )
        requests_df = requests.withColumn("reach_m", col("reach_m").cast(DOUBLE))
        recommended_case = when(col("best").isNotNull(), "recommended")
        status = recommended_case.when(is_valid, "no_measured_route").otherwise(
            "invalid_request"
        )
        pm25 = rounded_ratio(col("best.exposure"), col("best.length_m") * _LEVEL_SCALE)
        result_df = requests_df.join(
            routes_df, ["start_node", "reach_m"], "left"
        ).select(
            "request_id",
            status.alias("status"),
            col("best.local_hour").alias("start_hour"),
            _to_wkt_linestring(col("best.path")).alias("route"),
            (2 * col("best.length_m") / 1000).alias("length_km"),
            (2 * col("best.exposure") / (1000 * _LEVEL_SCALE)).alias("exposure"),
            pm25.alias("pm25"),
            air_band(pm25, scope.pollutant).alias("band"),
            col("best.support").alias("min_facts"),
            coalesce("n_hours", lit(0)).alias("n_hours"),
        )
        return checkpoint(result_df)


def compute_block_levels(star: Star, scope: Scope, hours: Iterable[int]) -> DataFrame:
    """Return the scaled 7-day mean (``level``) and ``n_facts`` per measured block and local hour."""
    scaled_mean = greatest(F.round(totals.mean() * _LEVEL_SCALE).cast(LONG), lit(0))
    return (
        totals.compute_scope_totals(
            star, scope, scope.last_week, ["local_hour"], grid=BLOCK
        )
        .where(col("local_hour").isin(*hours))
        .groupBy(*CELL, "local_hour")
        .agg(*totals.merge_aggregates())
        .select(*CELL, "local_hour", scaled_mean.alias("level"), "n_facts")
    )


def build_edges(segments: DataFrame, scope: Scope) -> DataFrame:
    """Build a directed edge in each direction for every valid segment in the bounding box.

    Edges include the coordinates and block of both endpoints. Self-loops and segments without both
    nodes or a positive length are dropped.
    """
    valid_df = segments.where("from_node != to_node AND length_m > 0")
    for endpoint in ("from", "to"):
        coords = {axis: col(f"{endpoint}_{axis}") for axis in _AXES}
        in_box_df = valid_df.where(in_box(*coords.values(), scope.box)).withColumns(
            coords
        )
        point_cols = (col(axis).cast(DOUBLE).alias(axis) for axis in _AXES)
        fields = (
            col(f"{endpoint}_node").alias("node"),
            *point_cols,
            cell_index().alias("block"),
        )
        valid_df = in_box_df.withColumns(grid_cell_columns(BLOCK)).withColumn(
            f"{endpoint}_end", struct(*fields)
        )
    edges_df = valid_df.selectExpr(
        "*", "stack(2, from_end, to_end, to_end, from_end) AS (a, b)"
    )
    return edges_df.select("a.*", "b.*", "length_m").toDF(*way_search.EDGE_COLUMNS)


def compute_edge_costs(
    segments: DataFrame, levels_df: DataFrame, scope: Scope
) -> DataFrame:
    """Compute each edge's cost per usable hour: its length times its endpoints' mean concentration."""
    edges_df = build_edges(segments, scope)
    for prefix, join_keys in (("", ["block"]), ("next_", ["next_block", "local_hour"])):
        block_stats = struct("level", "n_facts").alias(f"{prefix}air")
        block_stats_df = levels_df.select(
            cell_index().alias(f"{prefix}block"), "local_hour", block_stats
        )
        point = struct(*(col(prefix + axis).alias(axis) for axis in _AXES))
        edges_df = join_aggregates(edges_df, block_stats_df, join_keys).withColumn(
            f"{prefix}point", point
        )
    return edges_df.selectExpr(
        "local_hour",
        "node",
        "point",
        "next_node",
        "next_point",
        "step_m",
        "step_m * ((air.level + next_air.level) DIV 2) AS step_exposure",
        "least(air.n_facts, next_air.n_facts) AS step_support",
    )


def find_min_exposure_routes(
    edges_df: DataFrame, levels_df: DataFrame, requests_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``best`` route and ``n_hours`` for each routable (``start_node``, ``reach_m``) pair.

    The result depends on tables staged in ``scratch``.
    """
    hourly_levels = collect_list(array("local_hour", "level", "n_facts")).alias("hours")
    blocks_df = scratch.stage(
        levels_df.groupBy(cell_index().alias("block")).agg(hourly_levels)
    )
    for block_col in ("block", "next_block"):
        edges_df = edges_df.join(
            blocks_df.select(col("block").alias(block_col)), block_col, "left_semi"
        )
    edges_df = scratch.stage(edges_df)
    undirected_edges_df = edges_df.where("node < next_node").selectExpr(
        "node AS a", "next_node AS b"
    )
    nodes_df = label_connected_components(
        edges_df.select("node", *_AXES).distinct(), undirected_edges_df, scratch
    )
    nodes_df = scratch.stage(nodes_df.withColumns(grid_cell_columns(ZONE)))

    areas_df = scratch.stage(_build_search_areas(nodes_df, requests_df))
    area_edges_df = scratch.stage(
        edges_df.join(_find_nodes_in_areas(nodes_df, areas_df), "node")
    )
    area_blocks_df = area_edges_df.select(
        "area", explode(array("block", "next_block")).alias("block")
    )
    area_levels = area_blocks_df.distinct().join(blocks_df, "block").groupBy("area")
    area_levels = area_levels.agg(
        collect_list(struct("block", "hours")).alias("blocks")
    )
    area_inputs_df = scratch.stage(
        areas_df.select("area", "starts").join(area_levels, "area")
    )

    # The search is expensive for its input size, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(edges_df.sparkSession)
    grouped_edges, grouped_inputs = (
        df.repartition(num_partitions, "area").groupBy("area")
        for df in (area_edges_df, area_inputs_df)
    )
    result_schema = from_arrow_schema(way_search.RESULT_SCHEMA)
    return grouped_edges.cogroup(grouped_inputs).applyInArrow(
        way_search.search_area, result_schema
    )


def _build_search_areas(nodes_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each search ``area`` with its ``starts`` and a bounding box that covers their reach."""
    reaches_by_node = requests_df.groupBy(col("start_node").alias("node"))
    reaches_by_node = reaches_by_node.agg(collect_set("reach_m").alias("reaches"))
    latitude, longitude = map(col, _AXES)
    # Pad by one metre for rounding. Use the latitude nearest the pole, where a degree of longitude
    # is shortest.
    lat_delta = degrees((array_max("reaches") + 1.0) / EARTH_RADIUS_M)
    lon_delta = lat_delta / cos(radians(least(F.abs(latitude) + lat_delta, lit(90.0))))
    lon_delta = when(F.abs(longitude) + lon_delta < 180, lon_delta).otherwise(360.0)
    bounds = {
        "south": latitude - lat_delta,
        "north": latitude + lat_delta,
        "west": longitude - lon_delta,
        "east": longitude + lon_delta,
    }
    bound_aggs = [
        agg_func(bound).alias(bound)
        for bound, agg_func in zip(bounds, [F.min, F.max] * 2)
    ]
    start_nodes = nodes_df.join(reaches_by_node, "node").withColumns(bounds)
    start_nodes = start_nodes.groupBy("component", "node", "reaches")
    start_nodes = start_nodes.agg(F.min(cell_index()).alias("zone"), *bound_aggs)
    row_num = row_number().over(
        Window.partitionBy("component", "zone").orderBy("south", "node")
    )
    starts_agg = collect_list(struct("node", "reaches")).alias("starts")
    return (
        start_nodes.withColumn("batch", ceil(row_num / _STARTS_PER_AREA))
        .groupBy("component", "zone", "batch")
        .agg(F.min("node").alias("area"), starts_agg, *bound_aggs)
    )


def _find_nodes_in_areas(nodes_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Pair each ``area`` with every ``node`` of its component in its bounding box, joining by zone."""
    zone_key = ["component", *CELL]
    overlaps_box = (
        f"cell_lat BETWEEN floor(south * {ZONE}) AND floor(north * {ZONE}) AND "
        f"cell_lon BETWEEN floor(west * {ZONE}) AND floor(east * {ZONE})"
    )
    zones_df = (
        nodes_df.select(zone_key).distinct().join(areas_df.drop("starts"), "component")
    )
    candidates_df = nodes_df.join(zones_df.where(overlaps_box), zone_key)
    within_box = "latitude BETWEEN south AND north AND longitude BETWEEN west AND east"
    return candidates_df.where(within_box).select("area", "node").distinct()


def _to_wkt_linestring(points: Column) -> Column:
    coord_pairs = transform(
        points, lambda p: format_string("%.6f %.6f", p.longitude, p.latitude)
    )
    return concat(lit("LINESTRING ("), array_join(coord_pairs, ", "), lit(")"))
