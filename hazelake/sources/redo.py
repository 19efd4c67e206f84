"""Crash-safe partition overwrites using a redo log.

Spark overwrites a partition by deleting it and renaming the replacement into place, so a crash
between the two steps loses the data. To prevent this, the new data is first written in full to a
*redo directory* next to the table. Until that directory is marked as published, readers load the
affected partitions from it, and the next writer replays it before making any other change.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazelake.sources import folders

_WRITTEN, _PUBLISHED = "_WRITTEN", "_PUBLISHED"


@dataclass(frozen=True)
class Redo:
    """A redo log entry holding the full replacement data for some partitions of a table."""

    spark: SparkSession
    folder: str
    is_own: bool = False

    @classmethod
    def write(cls, table_path: str, df: DataFrame) -> "Redo":
        """Write replacement data to the redo log. The data is committed once this returns."""
        spark = df.sparkSession
        folder = f"{_redo_log_path(table_path)}/{uuid4().hex}"
        df.write.parquet(f"{folder}/rows")
        folders.mark(spark, folder, _WRITTEN)
        return cls(spark, folder, is_own=True)

    @classmethod
    def unpublished(cls, spark: SparkSession, table_path: str) -> "Redo | None":
        """Return the pending entry of an interrupted job. A single writer leaves at most one."""
        pending = folders.list_marked_folders(
            spark, _redo_log_path(table_path), _WRITTEN, unless=_PUBLISHED
        )
        return (
            cls(spark, f"{_redo_log_path(table_path)}/{pending[0]}")
            if pending
            else None
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the replacement data."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")

    def close(self) -> None:
        """Finalize an applied entry: delete it if this job wrote it, else mark it as published."""
        if not self.is_own:
            folders.mark(self.spark, self.folder, _PUBLISHED)
            return
        # Delete the marker first so a partially deleted directory is never treated as committed.
        for path in (f"{self.folder}/{_WRITTEN}", self.folder):
            file_system, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)


def _redo_log_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.redo"
