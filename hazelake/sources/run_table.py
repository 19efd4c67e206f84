"""Silver and quarantine measurement tables, partitioned by run date and run."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.functions.filing import partition_path, run_folder, silver_partitions
from hazelake.functions.times import date_parts
from hazelake.sources import folders, small_files
from hazelake.sources.scratch import Scratch
from hazelake.sources.table import empty_dataframe

_PARTITION_SCHEMA = schemas.struct(
    year=schemas.INT, month=schemas.INT, day=schemas.INT, run=schemas.STRING
)
_PARTITION_SOURCE_COLUMNS = ["run_date", "run_id"]
_SORT_COLUMNS = ["record_pos", "value_pos"]

# Maximum number of runs to look up individually. Above this, their day partitions are listed.
_MAX_LOOKUPS = 500


@dataclass(frozen=True)
class RunTable:
    """A Parquet table partitioned as ``year=/month=/day=/run=``; a rerun overwrites its partition.

    Dynamic partition overwrite only replaces partitions that have new rows. A rerun with no rows
    therefore writes one placeholder row with a null ``record_pos``, which readers filter out.

    Attributes:
        streams_reruns: Whether :meth:`stream` must re-emit a run when its rows change. This
            requires replacing the old file with one under a new name, which is more expensive.
    """

    spark: SparkSession
    path: str
    schema: StructType
    streams_reruns: bool = True

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read all runs, or only ``run_ids``, including ``year``, ``month`` and ``day``."""
        df = self._scan([self.path])
        if run_ids is not None:
            df = df.filter(
                col("run").isin([run_folder(lit(run_id)) for run_id in run_ids])
            )
        return _drop_placeholder_rows(df)

    def read_runs(self, runs_df: DataFrame) -> DataFrame:
        """Read the given ``run_date`` and ``run_id`` pairs without listing other day partitions."""
        run_path = partition_path(self.path, silver_partitions())
        paths = runs_df.select(run_path).take(_MAX_LOOKUPS + 1)
        if len(paths) <= _MAX_LOOKUPS:
            return _drop_placeholder_rows(self._scan(path for (path,) in paths))
        day_path = partition_path(self.path, date_parts(col("run_date")))
        days_df = self._scan(
            path for (path,) in runs_df.select(day_path).distinct().collect()
        )
        return _drop_placeholder_rows(days_df).join(
            runs_df, _PARTITION_SOURCE_COLUMNS, "left_semi"
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the rows of new runs, and of changed runs if ``streams_reruns`` is set."""
        reader = folders.create_stream_reader(self.spark, max_files).schema(
            self._filed_schema
        )
        # A file missing at read time was overwritten; its replacement arrives in a later batch.
        return _drop_placeholder_rows(
            reader.option("ignoreMissingFiles", True).parquet(self.path)
        )

    def replace(self, runs_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the runs in ``runs_df``, identified by ``run_id`` and ``run_date``, by ``df``.

        Other runs are unaffected, and no partition is created for a run that never had rows. A
        typical run is written as one file. ``df`` is evaluated several times, so stage it if it is
        expensive to compute.
        """
        df = df.select(self.schema.names)
        with Scratch(self.spark) as scratch:
            if folders.exists(self.spark, self.path):
                placeholders_df = scratch.stage(self._emptied(runs_df, df, scratch))
                df = df.unionByName(placeholders_df, allowMissingColumns=True)
            partitions = silver_partitions()
            small_files.overwrite_parquet_partitions(
                df, self.path, partitions, _SORT_COLUMNS, self.streams_reruns
            )

    @property
    def _filed_schema(self) -> StructType:
        return schemas.struct(self.schema, _PARTITION_SCHEMA)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = [path for path in set(paths) if folders.exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, self._filed_schema)
        reader = self.spark.read.schema(self._filed_schema).option(
            "basePath", self.path
        )
        with folders.listing_in_bulk(self.spark):
            return reader.parquet(*paths)

    def _emptied(
        self, runs_df: DataFrame, df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the runs that have existing rows but no new rows in ``df``."""
        empty_runs_df = runs_df.select(_PARTITION_SOURCE_COLUMNS).subtract(
            df.select(_PARTITION_SOURCE_COLUMNS).distinct()
        )
        return (
            self.read_runs(scratch.stage(empty_runs_df))
            .select(_PARTITION_SOURCE_COLUMNS)
            .distinct()
        )


def _drop_placeholder_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("record_pos").isNotNull()).drop("run")
