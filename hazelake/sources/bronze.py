"""Bronze layer: every readable response, stored as received with its run's as-of time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length

from hazelake import schemas
from hazelake.functions.filing import bronze_partitions, partition_path
from hazelake.functions.times import timestamp_literal, utc_now
from hazelake.operators.selection import last_per_key
from hazelake.sources.folders import listing_in_bulk
from hazelake.sources.small_files import overwrite_text_partitions
from hazelake.sources.table import Table, empty_dataframe

_FILE_SCHEMA = schemas.struct(
    value=schemas.STRING, run_date=schemas.DATE, run=schemas.STRING
)
_MANIFEST_SCHEMA = schemas.struct(schemas.RUN, archived_at=schemas.TIMESTAMP_NTZ)
_RESPONSE_SCHEMA = schemas.struct(schemas.RUN, body=schemas.STRING)


class BronzeTable:
    """Stores one JSON file per run in ``run_date=/run=`` partitions, plus a manifest of the runs.

    Each file holds the response followed by one newline, which is stripped on read.
    """

    def __init__(
        self, spark: SparkSession, responses_path: str, manifest_path: str
    ) -> None:
        self._spark = spark
        self._path = responses_path
        self._register = Table(
            spark, manifest_path, _MANIFEST_SCHEMA, partition_by="run_date"
        )

    def archive(self, responses: DataFrame) -> None:
        """Write runs with their ``body``. Re-archiving a run overwrites only its own partition."""
        overwrite_text_partitions(responses, self._path, bronze_partitions(), "body")
        self._register.append(
            responses.withColumn("archived_at", timestamp_literal(utc_now()))
        )

    def filings(self) -> DataFrame:
        """Return the manifest, which lists every partition date each run was written under.

        A manually triggered run is partitioned by its as-of time, so rerunning it on a later day
        writes to a different partition.
        """
        return self._register.read()

    def runs(self) -> DataFrame:
        """Return each run with the date and as-of time of its most recently archived response."""
        return last_per_key(self.filings(), ["run_id"], ["archived_at"]).drop(
            "archived_at"
        )

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the latest response for every archived run, or only for the given runs."""
        runs = self.runs()
        partitions = bronze_partitions()
        if run_ids is None:
            paths = [] if self.filings().isEmpty() else [self._path]
        else:
            runs = runs.filter(col("run_id").isin(list(run_ids)))
            path_rows = runs.select(partition_path(self._path, partitions)).collect()
            paths = [path for (path,) in path_rows]
        return (
            self._files(paths)
            .join(runs.withColumns(partitions), list(partitions))
            .withColumn("body", left("value", length("value") - 1))
            .select(_RESPONSE_SCHEMA.names)
        )

    def _files(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, _FILE_SCHEMA)
        reader = self._spark.read.schema(_FILE_SCHEMA).option("basePath", self._path)
        with listing_in_bulk(self._spark):
            return reader.text(paths, wholetext=True)
