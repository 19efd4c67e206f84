"""Geospatial expressions for bounding boxes, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    radians,
    shiftleft,
    sin,
    sqrt,
    when,
)

from hazelake.config import Box
from hazelake.schemas import INT, LONG

EARTH_RADIUS_M = 6_371_000

# Grid resolutions in cells per degree. A zone spans about 11 km north to south, a block about 1 km.
ZONE, BLOCK = 10, 100
CELL = ("cell_lat", "cell_lon")


def in_box(latitude: Column, longitude: Column, box: Box) -> Column:
    """Check whether a point lies within a bounding box, bounds inclusive."""
    return latitude.between(box.south, box.north) & longitude.between(
        box.west, box.east
    )


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` columns, derived from ``latitude`` and ``longitude``."""
    return {
        "cell_lat": floor(col("latitude") * cells_per_degree).cast(INT),
        "cell_lon": floor(col("longitude") * cells_per_degree).cast(INT),
    }


def cell_index(lat_offset: int = 0, lon_offset: int = 0) -> Column:
    """Encode a row's grid cell, optionally offset, as a long that sorts by latitude, then longitude."""
    return (
        shiftleft(col("cell_lat").cast(LONG) + lat_offset, 32)
        + col("cell_lon")
        + lon_offset
    )


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in metres."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }
