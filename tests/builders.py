"""Test data builders with valid defaults. All sensors, locations and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazelake import Star, schemas

AS_OF = datetime(2026, 7, 7, 9, 5)
MEASURED_AT = datetime(2026, 7, 7, 9, 0)

POLLUTANT_KEYS = {"P0": 1, "P1": 2, "P2": 3}
POLLUTANT_ROWS = [
    (1, "P0", "PM1", None),
    (2, "P1", "PM10", Decimal(45)),
    (3, "P2", "PM2.5", Decimal(15)),
]

Rows = Iterable[dict | tuple]


def minutes(n: float) -> timedelta:
    return timedelta(minutes=n)


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: Rows) -> str:
    """Write the given tables as a Parquet snapshot, leaving all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.ALL_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for one column, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_reading(*entries: tuple, sensor_id=1, at=MEASURED_AT, **location) -> dict:
    """Build a raw feed reading. Each entry is an ``(id, value_type, value)`` tuple."""
    default_location = {
        "id": 1000,
        "latitude": "48.85",
        "longitude": "2.35",
        "indoor": "0",
        "country": "FR",
    }
    return {
        "id": 1,
        "timestamp": None if at is None else str(at),
        "sensor": {
            "id": sensor_id,
            "sensor_type": {"name": "DX-1", "manufacturer": "Acme"},
        },
        "location": default_location | location,
        "sensordatavalues": [
            dict(zip(("id", "value_type", "value"), entry)) for entry in entries
        ],
    }


def make_feed(spark: SparkSession, *readings: dict, run_id: str = "run") -> DataFrame:
    rows = [
        {"run_id": run_id, "record_pos": i, **reading}
        for i, reading in enumerate(readings)
    ]
    return make_df(spark, schemas.FEED_READING, rows)


def make_payload(
    run_id: str, *readings: dict, as_of: datetime = AS_OF, **overrides
) -> dict:
    defaults = {
        "run_id": run_id,
        "job_id": "job",
        "as_of": as_of,
        "body": json.dumps(readings),
    }
    return defaults | overrides


def run(run_id: str = "run", as_of: datetime = AS_OF) -> dict:
    return {"run_id": run_id, "job_id": "job", "run_date": as_of.date(), "as_of": as_of}


def make_measurement(measurement_id, value=10.0, at=MEASURED_AT, **overrides) -> dict:
    """Build a row of the silver table."""
    local_time = to_paris_time(at)
    defaults = {
        **run(as_of=overrides.get("as_of", AS_OF)),
        "record_pos": measurement_id,
        "value_pos": 0,
        "measurement_id": measurement_id,
        "sensor_id": 1,
        "sensor_model": "DX-1",
        "location_id": 1000,
        "latitude": 48.85,
        "longitude": 2.35,
        "indoor": False,
        "pollutant_code": "P2",
        "raw_value": str(value),
        "value": value,
        "ts_utc": at,
        "local_date": local_time.date(),
        "local_hour": local_time.hour,
    }
    return defaults | overrides


def make_fact(value, at=MEASURED_AT, place=1, pollutant="P2", **overrides) -> dict:
    """Build a fact row that uses ``place`` as both its sensor key and its location key."""
    local_time = to_paris_time(at)
    defaults = {
        "measurement_id": 1,
        "date_key": int(f"{local_time:%Y%m%d}"),
        "local_hour": local_time.hour,
        "sensor_key": place,
        "location_key": place,
        "pollutant_key": POLLUTANT_KEYS[pollutant],
        "value_ug_m3": round(Decimal(str(value)), 6),
        "ts_utc": at,
        "run_id": "run",
    }
    return defaults | overrides


def location(key: int, latitude="48.85", longitude="2.35", indoor=False) -> dict:
    return {
        "location_key": key,
        "location_id": key,
        "latitude": None if latitude is None else Decimal(latitude),
        "longitude": None if longitude is None else Decimal(longitude),
        "indoor": indoor,
    }


def date_row(day: date) -> tuple:
    key = int(f"{day:%Y%m%d}")
    return (
        key,
        day,
        day.year,
        day.month,
        day.day,
        day.isoweekday(),
        day.isoweekday() in (6, 7),
    )


def make_star(
    spark: SparkSession, facts: list[dict], locations: Rows | None = None
) -> Star:
    """Build a star schema from facts. IDs equal keys; locations default to outdoors in Paris."""
    days = {datetime.strptime(str(row["date_key"]), "%Y%m%d").date() for row in facts}
    sensors = {(row["sensor_key"], row["sensor_key"]) for row in facts}
    if locations is None:
        locations = [location(key) for key in {row["location_key"] for row in facts}]
    return Star.of(
        fact_measurement=make_df(spark, schemas.FACT_MEASUREMENT, facts),
        dim_date=make_df(spark, schemas.DIM_DATE, map(date_row, days)),
        dim_sensor=make_df(spark, schemas.DIM_SENSOR, sensors),
        dim_location=make_df(spark, schemas.DIM_LOCATION, locations),
        dim_pollutant=make_df(spark, schemas.DIM_POLLUTANT, POLLUTANT_ROWS),
    )


def to_paris_time(at: datetime) -> datetime:
    return (
        at.replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo("Europe/Paris"))
        .replace(tzinfo=None)
    )


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
