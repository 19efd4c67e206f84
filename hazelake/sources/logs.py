"""Per-run audit logs. A rerun upserts its entries instead of duplicating them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, struct
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.sources.scratch import Scratch
from hazelake.sources.table import Table

_PARTITION_COLUMN = "filed_on"


class RunLog:
    """A log table partitioned by the date of each entry's first write.

    New entries are appended. An entry never moves between partitions, so a rerun rewrites only
    its own date partition.

    Args:
        key: The columns that uniquely identify an entry.
        timed_by: The time column from which the partition date is derived.
        kept: The columns that retain their original value when an entry is updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        timed_by: str,
        kept: Sequence[str],
    ) -> None:
        storage_schema = schemas.struct(schema, **{_PARTITION_COLUMN: schemas.DATE})
        self._table = Table(
            spark, path, storage_schema, partition_by=_PARTITION_COLUMN, sort_by=key
        )
        self._key = list(key)
        self._timed_by = timed_by
        self._kept = [*kept, _PARTITION_COLUMN]

    def create(self) -> None:
        """Create an empty log table if it does not exist."""
        self._table.create()

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self._table.read().drop(_PARTITION_COLUMN)

    def import_rows(self, entries: DataFrame) -> None:
        """Import historical entries unchanged if the log is empty."""
        self._table.import_rows(self._filed(entries))

    def upsert(self, entries: DataFrame) -> None:
        """Insert new entries and update existing entries with the same key."""
        entries = self._filed(entries)
        # For a small batch, the semi-join scans the history without shuffling it.
        existing_df = self._table.read().join(entries, self._key, "left_semi")
        original_df = existing_df.select(*self._key, struct(self._kept).alias("first"))
        preserved_columns = {
            name: coalesce(f"first.{name}", name) for name in self._kept
        }
        merged_df = entries.join(original_df, self._key, "left").withColumns(
            preserved_columns
        )
        with Scratch(entries.sparkSession) as scratch:
            metrics = [count("first"), collect_set(_PARTITION_COLUMN)]
            merged_df, (n_updates, partition_dates) = scratch.stage_measuring(
                merged_df, metrics
            )
            if n_updates:
                self._table.upsert(merged_df, self._key, partition_dates)
            elif partition_dates:
                self._table.append(merged_df)

    def _filed(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn(
            _PARTITION_COLUMN, col(self._timed_by).cast(schemas.DATE)
        )


def ingestion_log(spark: SparkSession, path: str) -> RunLog:
    """Return the log that records the outcome and lineage of each run's latest attempt."""
    return RunLog(
        spark,
        path,
        schemas.INGESTION_LOG,
        key=["run_id"],
        timed_by="executed_at",
        kept=["job_id"],
    )


def quality_alerts(spark: SparkSession, path: str) -> RunLog:
    """Return the log that records the latest alert for each run blocked by the quality gate."""
    return RunLog(
        spark, path, schemas.QUALITY_ALERT, key=["run_id"], timed_by="run_date", kept=[]
    )


def quality_log(spark: SparkSession, path: str) -> RunLog:
    """Return the log of the latest result per run and rule, dated by the run's first attempt."""
    return RunLog(
        spark,
        path,
        schemas.QUALITY_LOG,
        key=["run_id", "rule"],
        timed_by="created_at",
        kept=["job_id", "created_at"],
    )
