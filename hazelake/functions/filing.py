"""Partition columns and storage paths for a run's files, relative to the lake root."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_replace, sha2

from hazelake.functions.times import date_parts
from hazelake.schemas import DATE

BRONZE_FOLDER = "bronze/responses"
SILVER_FOLDER = "silver/measurements"
QUARANTINE_FOLDER = "silver/quarantine"

_READABLE_NAME_LENGTH = 100
_DIGEST_LENGTH = 16


def run_date(logical_date: Column, as_of: Column) -> Column:
    """Return a run's partition date. Manual runs have no logical date and fall back to ``as_of``."""
    return coalesce(logical_date, as_of.cast(DATE))


def run_folder(run_id: Column) -> Column:
    """Return a filesystem-safe directory name for a run.

    Run IDs are free text, so the ID is sanitized and truncated. A hash of the full ID is appended to
    avoid collisions between IDs that produce the same prefix.
    """
    sanitized_id = regexp_replace(run_id, r"\W", "-").substr(1, _READABLE_NAME_LENGTH)
    return concat_ws("-", sanitized_id, sha2(run_id, 256).substr(1, _DIGEST_LENGTH))


def bronze_partitions() -> dict[str, Column]:
    """Return the bronze partition columns, derived from ``run_date`` and ``run_id``."""
    return {"run_date": col("run_date"), "run": run_folder(col("run_id"))}


def silver_partitions() -> dict[str, Column]:
    """Return the silver and quarantine partition columns, derived from ``run_date`` and ``run_id``."""
    return {**date_parts(col("run_date")), "run": run_folder(col("run_id"))}


def bronze_path() -> Column:
    """Return the partition path of a run's raw response."""
    return partition_path(BRONZE_FOLDER, bronze_partitions())


def silver_path() -> Column:
    """Return the partition path of a run's valid measurements."""
    return partition_path(SILVER_FOLDER, silver_partitions())


def quarantine_path() -> Column:
    """Return the partition path of a run's rejected measurements."""
    return partition_path(QUARANTINE_FOLDER, silver_partitions())


def partition_path(folder: str, partitions: dict[str, Column]) -> Column:
    """Return the Hive-style partition path under ``folder`` that Spark writes a row to."""
    segments = [concat_ws("=", lit(name), value) for name, value in partitions.items()]
    return concat_ws("/", lit(folder), *segments)
