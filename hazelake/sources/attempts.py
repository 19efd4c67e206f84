"""Quality gate results for each run, persisted before any data is loaded.

An *attempt* is one invocation of the ingestion, covering any number of runs. Its directory holds
their quality report, plus marker files added once silver and the ingestion log are each written.
The lake itself therefore records which runs can be loaded from silver and which never finished.
"""

from collections.abc import Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelake import schemas
from hazelake.functions.times import utc_now
from hazelake.operators.selection import last_per_key
from hazelake.sources import folders
from hazelake.sources.table import Table

STORED, LOGGED = "_STORED", "_LOGGED"
_STARTED_MARKER = "_BEGUN"
_QUALITY_REPORT_SCHEMA = schemas.struct(
    schemas.RUN,
    **dict.fromkeys(("n_total", "n_valid", "n_rejected"), schemas.LONG),
    pass_rate=schemas.DOUBLE,
    passed=schemas.BOOLEAN,
    attempt=schemas.STRING,
)


class Attempt(NamedTuple):
    """An ingestion attempt's name and persisted quality report."""

    name: str
    report: DataFrame


class AttemptStore:
    """Stores each ingestion attempt in its own directory. Attempt names sort chronologically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def begin(self, report: DataFrame) -> Attempt:
        """Start a new attempt and persist its quality report."""
        name = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        self.mark([name], _STARTED_MARKER)
        report.write.parquet(self._folder(name), mode="append")
        return Attempt(
            name, self._spark.read.schema(report.schema).parquet(self._folder(name))
        )

    def mark(self, names: Iterable[str], marker: str) -> None:
        """Write a marker file for each attempt to record that it completed a step."""
        for name in names:
            folders.mark(self._spark, self._folder(name), marker)

    def unfinished(self) -> list[str]:
        """List the attempts that wrote silver but not the ingestion log."""
        return self._between(STORED, LOGGED)

    def verdicts(self) -> DataFrame:
        """Return each run's latest counts and quality gate result, with the ``attempt`` name.

        A run is excluded if its latest attempt stopped before the silver write completed.
        """
        with folders.listing_in_bulk(self._spark):
            reports = Table(
                self._spark, self._path, _QUALITY_REPORT_SCHEMA, "attempt"
            ).read()
        incomplete_attempts = self._between(_STARTED_MARKER, STORED)
        latest_reports = last_per_key(reports, ["run_id"], ["attempt"])
        return latest_reports.filter(~col("attempt").isin(incomplete_attempts))

    def _between(self, present_marker: str, absent_marker: str) -> list[str]:
        attempt_dirs = folders.list_marked_folders(
            self._spark, self._path, present_marker, unless=absent_marker
        )
        return [folder.removeprefix("attempt=") for folder in attempt_dirs]

    def _folder(self, name: str) -> str:
        return f"{self._path}/attempt={name}"
