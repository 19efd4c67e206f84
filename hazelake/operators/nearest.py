"""Exact nearest-neighbour search by great-circle distance, with no radius limit or cross join.

Targets are grouped into progressively finer grid cells. Each origin keeps only the cells that may
contain its nearest target: a cell is pruned when the minimum distance to its bounding box exceeds
the distance to a known target in another cell. Only a few cells per origin remain at each level,
regardless of point density, and exact distances are computed only once those cells are small.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    shiftleft,
    shiftright,
    sqrt,
    struct,
)

from hazelake.functions.geo import to_cartesian_m, distance_m
from hazelake.operators.selection import join_aggregates
from hazelake.schemas import LONG
from hazelake.sources.scratch import Scratch

COORDINATE_COLUMNS = ("latitude", "longitude")

# Each level splits a cell into a 4x4 grid, until no candidate cell exceeds the target limit.
_BITS_PER_LEVEL = 2
_TARGETS_PER_CELL = 32

# Distances are compared in whole metres, so a target up to a metre farther away can still tie.
_TIE_MARGIN_M = 1.01


def join_nearest_points(
    origins: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the closest row of ``targets`` to each origin as a ``nearest`` struct, with ``distance_m``.

    Both inputs must have distinct ``latitude`` and ``longitude`` pairs with six decimal places.
    Distances are rounded to whole metres, and ties are broken by lowest latitude, then longitude.
    Both columns are null if there are no targets. The result reads from tables staged in ``scratch``.
    """
    grid_targets, bits = _add_grid_coordinates(targets)
    candidates = origins.select(*COORDINATE_COLUMNS, lit(0).cast(LONG).alias("cell"))
    while True:
        bits -= _BITS_PER_LEVEL
        candidates = scratch.stage(_refine_candidates(candidates, grid_targets, bits))
        if (
            candidates.filter(col("n_targets") > _TARGETS_PER_CELL).isEmpty()
            or bits == 0
        ):
            break

    target = col("target")
    distance = distance_m(
        col("latitude"), col("longitude"), target.latitude, target.longitude
    )
    sort_key = struct("distance_m", target.latitude, target.longitude)
    nearest = (
        candidates.join(
            grid_targets.select(_cell_id(bits).alias("cell"), "target"), "cell"
        )
        .withColumn("distance_m", F.round(distance).cast(LONG))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.min("distance_m").alias("distance_m"),
            min_by(target, sort_key).alias("nearest"),
        )
    )
    return origins.join(nearest, list(COORDINATE_COLUMNS), "left")


def _add_grid_coordinates(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return targets with microdegree offsets from the south-west corner, and the offset bit width."""
    row, column = ((col(name) * 1_000_000).cast(LONG) for name in COORDINATE_COLUMNS)
    extent = targets.agg(F.min(row), F.max(row), F.min(column), F.max(column)).first()
    south, north, west, east = (bound or 0 for bound in extent)
    n_levels = math.ceil(
        max(north - south, east - west, 1).bit_length() / _BITS_PER_LEVEL
    )
    grid_targets = targets.withColumns(
        {
            "target": struct(*targets.columns),
            "row": row - south,
            "column": column - west,
            **to_cartesian_m(col("latitude"), col("longitude")),
        }
    )
    return grid_targets, n_levels * _BITS_PER_LEVEL


def _cell_id(bits: int) -> Column:
    """Return a target's cell id at the grid level where cells are ``2 ** bits`` wide."""
    return shiftleft(shiftright("row", bits), 32) + shiftright("column", bits)


def _explode_child_cells(candidates: DataFrame) -> DataFrame:
    """Explode each origin's candidate cells into their child cells at the next grid level."""
    child_positions = product(range(2**_BITS_PER_LEVEL), repeat=2)
    offsets = lit([(row << 32) + column for row, column in child_positions])
    child_id = shiftleft("cell", _BITS_PER_LEVEL) + col("offset")
    return candidates.withColumn("offset", explode(offsets)).select(
        *COORDINATE_COLUMNS, child_id.alias("cell")
    )


def _refine_candidates(
    candidates: DataFrame, grid_targets: DataFrame, bits: int
) -> DataFrame:
    """Replace each origin's cells with the child cells that may contain its nearest target."""
    origin_xyz = to_cartesian_m(col("latitude"), col("longitude"))
    cell_stats = grid_targets.groupBy(_cell_id(bits).alias("cell")).agg(
        count("*").alias("n_targets"),
        *(F.min(axis).alias(f"low_{axis}") for axis in origin_xyz),
        *(F.max(axis).alias(f"high_{axis}") for axis in origin_xyz),
        *(min_by(axis, _cell_id(0)).alias(f"sample_{axis}") for axis in origin_xyz),
    )
    # Chord distance gives the same ordering as great-circle distance and is easier to bound.
    to_sample = [col(f"sample_{axis}") - col(axis) for axis in origin_xyz]
    to_bbox = [
        least(greatest(axis, f"low_{axis}"), f"high_{axis}") - col(axis)
        for axis in origin_xyz
    ]
    return (
        join_aggregates(_explode_child_cells(candidates), cell_stats, ["cell"])
        .withColumns(origin_xyz)
        .withColumn("at_least", _vector_norm(to_bbox))
        .withColumn(
            "best_known",
            F.min(_vector_norm(to_sample)).over(
                Window.partitionBy(*COORDINATE_COLUMNS)
            ),
        )
        .filter(col("at_least") <= col("best_known") + _TIE_MARGIN_M)
        .select(*COORDINATE_COLUMNS, "cell", "n_targets")
    )


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
