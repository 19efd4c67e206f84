"""Staging of intermediate results in the shared checkpoint directory, to survive executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hazelake.session import is_local
from hazelake.sources import folders
from hazelake.sources.table import empty_dataframe

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/hazelake-{purpose}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage so that later writes cannot affect it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


class Scratch:
    """A temporary directory for one job's staged tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a staged table is columnar and has size statistics, so Spark can prune
    columns and broadcast it only when it is small. A DataFrame returned by the job must not
    depend on a staged table; pass it through :func:`checkpoint` first.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self._spark, self._folder
        )
        file_system.delete(hadoop_path, True)

    def stage(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write a DataFrame to Parquet and read it back. A ``rows_per_file`` of 0 means no limit.

        Empty input yields a DataFrame that the optimiser knows is empty, which lets it eliminate
        downstream joins and unions.
        """
        return self.stage_measuring(df, [], rows_per_file)[0]

    def stage_measuring(
        self, df: DataFrame, aggregates: Sequence[Column], rows_per_file: int = 0
    ) -> tuple[DataFrame, list]:
        """Like :meth:`stage`, but also return the values of small aggregates.

        The aggregates are observed during the write, so they need no extra Spark job.
        """
        path = f"{self._folder}/{uuid4().hex}"
        observation = Observation()
        metrics = [
            agg.alias(f"m{i}") for i, agg in enumerate([count("*"), *aggregates])
        ]
        writer = df.observe(observation, *metrics).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_rows, *values = observation.get.values()
        if n_rows == 0:
            return empty_dataframe(self._spark, df.schema.toNullable()), values
        return self._spark.read.schema(df.schema).parquet(path), values


def has_rows(staged_df: DataFrame) -> bool:
    """Return whether a result of :meth:`Scratch.stage` has rows, without running a Spark job."""
    return bool(staged_df.inputFiles())
