"""Exports for downstream consumers outside the lake."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazelake import schemas
from hazelake.analytics.dashboard import CALENDAR_DAYS, map_layer
from hazelake.config import DAY, Scope
from hazelake.session import run_concurrently
from hazelake.sources import folders
from hazelake.sources.lake import Lake
from hazelake.sources.snapshot import Snapshot
from hazelake.sources.table import dynamic_overwrite_writer
from hazelake.star import Star

MAP_POINT_SCHEMA = schemas.struct(
    latitude=schemas.COORDINATE,
    longitude=schemas.COORDINATE,
    pm25=schemas.DOUBLE,
    band=schemas.STRING,
    within_limit=schemas.BOOLEAN,
    heat=schemas.DOUBLE,
)
EXTRACT_SCHEMA = schemas.struct(
    measurement_id=schemas.LONG,
    local_date=schemas.DATE,
    local_hour=schemas.INT,
    is_weekend=schemas.BOOLEAN,
    ts_utc=schemas.TIMESTAMP_NTZ,
    sensor_id=schemas.LONG,
    sensor_model=schemas.STRING,
    location_id=schemas.LONG,
    latitude=schemas.COORDINATE,
    longitude=schemas.COORDINATE,
    indoor=schemas.BOOLEAN,
    pollutant=schemas.STRING,
    value_ug_m3=schemas.AMOUNT,
)

_MAP_LAYER_FOLDER = "map_layer"
_EXTRACT_FOLDER = "star_extract"
_SUCCESS_MARKER = "_SUCCESS"


def export_map_layer(star: Star, scope: Scope, export_dir: str) -> None:
    """Write the map points as JSON Lines, overwriting the previous export."""
    map_layer(star, scope).write.json(
        f"{export_dir}/{_MAP_LAYER_FOLDER}", mode="overwrite"
    )


def read_map_layer(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported map points."""
    return spark.read.json(
        f"{export_dir}/{_MAP_LAYER_FOLDER}", MAP_POINT_SCHEMA, mode="FAILFAST"
    )


def export_extract(
    star: Star, today: date, export_dir: str, days: int = CALENDAR_DAYS
) -> None:
    """Write denormalized facts for the last ``days`` calendar days, partitioned by local date.

    Each day's extract has its own folder. A completed extract is left unchanged, and an
    interrupted one is completed on rerun.
    """
    folder = f"{export_dir}/{_EXTRACT_FOLDER}/{today}"
    if not folders.exists(star.spark, f"{folder}/{_SUCCESS_MARKER}"):
        flat_df = star.from_date(today - (days - 1) * DAY).flattened()
        extract = flat_df.withColumnRenamed("label", "pollutant").select(
            EXTRACT_SCHEMA.names
        )
        with folders.even_scans(star.spark):
            dynamic_overwrite_writer(extract, "local_date").parquet(folder)
        folders.mark(star.spark, folder, _SUCCESS_MARKER)


def read_extract(spark: SparkSession, today: date, export_dir: str) -> DataFrame:
    """Read the extract exported for the given day."""
    extract = spark.read.schema(EXTRACT_SCHEMA).parquet(
        f"{export_dir}/{_EXTRACT_FOLDER}/{today}"
    )
    return extract.select(EXTRACT_SCHEMA.names)


def export_snapshot(lake: Lake, folder: str) -> Snapshot:
    """Copy every table to a folder, as a backup or as input for dry runs.

    Fails rather than overwriting a table that already exists in ``folder``.
    """
    snapshot = Snapshot(lake.spark, folder)

    def export_table(name: str) -> None:
        lake.read(name).select(schemas.LAKE_TABLES[name].names).write.parquet(
            snapshot.path(name)
        )

    run_concurrently(
        lake.spark, *(partial(export_table, name) for name in schemas.LAKE_TABLES)
    )
    return snapshot
