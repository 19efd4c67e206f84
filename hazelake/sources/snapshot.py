"""A read-only export of the lake's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazelake import schemas
from hazelake.sources.folders import read_parquet_stream
from hazelake.star import Star


@dataclass(frozen=True)
class Snapshot:
    """A directory that stores each table as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(schemas.ALL_TABLES[name]).parquet(self.path(name))

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Stream a table with at most ``max_files`` files per micro-batch."""
        return read_parquet_stream(
            self.spark, self.path(name), schemas.ALL_TABLES[name], max_files
        )

    def star(self) -> Star:
        """Return the star schema: the fact table and its dimensions."""
        return Star(self.read)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"
