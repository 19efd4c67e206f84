"""Access to all lakehouse tables under a single root directory."""

from collections.abc import Collection
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelake import schemas
from hazelake.config import LOCAL_TIMEZONE, QUALITY_ALERT
from hazelake.functions.filing import BRONZE_FOLDER, QUARANTINE_FOLDER, SILVER_FOLDER
from hazelake.operators.decoding import decode, explode_readings
from hazelake.operators.dimensions import find_missing_pollutants
from hazelake.session import run_concurrently
from hazelake.sources import logs
from hazelake.sources.attempts import AttemptStore
from hazelake.sources.bronze import BronzeTable
from hazelake.sources.folders import even_scans
from hazelake.sources.run_table import RunTable
from hazelake.sources.snapshot import Snapshot
from hazelake.sources.table import BaseReader, Table
from hazelake.star import Star

WAREHOUSE_TABLES = (*schemas.STAR_TABLES, *schemas.LOG_TABLES)


def open_fact_table(
    spark: SparkSession, path: str, base_reader: BaseReader = None
) -> Table:
    """Return the fact table, partitioned by local date and sorted for data skipping.

    The sort order lets filters on pollutant and time skip row groups.
    """
    sort_columns = ("pollutant_key", "ts_utc")
    return Table(
        spark, path, schemas.FACT_MEASUREMENT, "date_key", sort_columns, base_reader
    )


class Lake:
    """Raw responses (bronze), validated measurements (silver), star schema (gold) and logs (meta).

    Only one job may write to a lake at a time.

    Args:
        root: A directory on a file system accessible to all executors.
        timezone: The time zone for local dates and hours. It must never change for a given lake.
        base: A snapshot whose star schema this lake extends. Fact and dimension rows are
            immutable, so the lake reads them in place and stores only new rows. This gives a
            zero-copy clone of a star schema of any size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timezone: str = LOCAL_TIMEZONE,
        base: Snapshot | None = None,
    ) -> None:
        def get_base_reader(name: str) -> BaseReader:
            return cache(partial(base.read, name)) if base else None

        def open_dimension(name: str) -> Table:
            schema = schemas.STAR_TABLES[name]
            return Table(
                spark, f"{root}/gold/{name}", schema, inherited=get_base_reader(name)
            )

        self.spark = spark
        self.root = root
        self.timezone = timezone
        self._has_base = base is not None

        self.bronze = BronzeTable(
            spark, f"{root}/{BRONZE_FOLDER}", f"{root}/bronze/runs"
        )
        self.silver = RunTable(spark, f"{root}/{SILVER_FOLDER}", schemas.MEASUREMENT)
        self.quarantine = RunTable(
            spark,
            f"{root}/{QUARANTINE_FOLDER}",
            schemas.QUARANTINED_MEASUREMENT,
            streams_reruns=False,
        )
        self.dim_date = open_dimension("dim_date")
        self.dim_pollutant = open_dimension("dim_pollutant")
        self.dim_sensor = open_dimension("dim_sensor")
        self.dim_location = open_dimension("dim_location")
        self.fact_measurement = open_fact_table(
            spark, f"{root}/gold/fact_measurement", get_base_reader("fact_measurement")
        )
        self.ingestion_log = logs.ingestion_log(spark, f"{root}/meta/ingestion_log")
        self.quality_log = logs.quality_log(spark, f"{root}/meta/quality_log")
        self.quality_alerts = logs.quality_alerts(spark, f"{root}/meta/quality_alerts")
        self.attempts = AttemptStore(spark, f"{root}/meta/attempts")
        # Optional fault reports from sensor hosts. No job in this package writes this table.
        self.sensor_faults = Table(
            spark, f"{root}/meta/sensor_faults", schemas.FAULT_REPORT
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by its name in a snapshot. Feed tables are derived from the bronze layer."""
        feed_renames = {"run_date": "logical_date"}
        readers = {
            "feed_payloads": lambda: self.bronze.read().withColumnsRenamed(
                feed_renames
            ),
            "feed_runs": lambda: self.bronze.runs().withColumnsRenamed(feed_renames),
            "feed_readings": lambda: explode_readings(decode(self.bronze.read())),
            "silver_measurements": self.silver.read,
            "quarantined_measurements": self.quarantine.read,
        }
        return readers[name]() if name in readers else self._table(name).read()

    def star(self) -> Star:
        """Return the star schema. Each table reflects its state at the time of first access."""
        return Star(self.read, filed_by_date=not self._has_base)

    def open_alerts(self) -> DataFrame:
        """Return alerts for runs that are still blocked, with no later attempt loaded."""
        blocked_runs = self.ingestion_log.read().filter(col("status") == QUALITY_ALERT)
        return self.quality_alerts.read().join(blocked_runs, "run_id", "left_semi")

    def set_up(self) -> None:
        """Create any missing star schema and log tables and seed the pollutants. Idempotent."""
        run_concurrently(
            self.spark, *(self._table(name).create for name in WAREHOUSE_TABLES)
        )
        self.seed_pollutants()

    def seed_pollutants(self) -> None:
        """Insert the standard pollutants whose codes are missing from the dimension."""
        missing_df = find_missing_pollutants(self.dim_pollutant.read())
        if not missing_df.isEmpty():
            self.dim_pollutant.append(missing_df)

    def import_tables(self, snapshot: Snapshot, table_names: Collection[str]) -> None:
        """Import the given snapshot tables unchanged, skipping any non-empty target table."""
        if "dim_pollutant" in table_names:
            self._require_same_pollutant_keys(snapshot)
        tasks = [
            partial(self._table(name).import_rows, snapshot.read(name))
            for name in table_names
        ]
        with even_scans(self.spark):
            run_concurrently(self.spark, *tasks)

    def register_views(self, prefix: str = "") -> None:
        """Register the current state of the star schema and log tables as temporary views."""
        for name in WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(prefix + name)

    def _require_same_pollutant_keys(self, snapshot: Snapshot) -> None:
        """Raise if the snapshot's pollutant keys do not match those already in this lake.

        Imported facts keep their surrogate keys, which must refer to the same pollutants here.
        """
        lake_keys, snapshot_keys = (
            source.read("dim_pollutant").select("pollutant_key", "pollutant_code")
            for source in (self, snapshot)
        )
        if not (lake_keys.isEmpty() or snapshot_keys.subtract(lake_keys).isEmpty()):
            raise ValueError(
                f"{self.root} has other pollutant keys; import into a new lake"
            )

    def _table(self, name: str) -> Table | logs.RunLog:
        if name not in WAREHOUSE_TABLES:
            raise ValueError(f"no such table: {name}")
        return getattr(self, name)
