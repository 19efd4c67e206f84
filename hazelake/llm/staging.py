"""Staging of an operator's intermediate tables in the cluster's shared storage."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hazelake.session import session_settings
from hazelake.sources.scratch import Scratch

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable small Arrow batches, zstd compression and shuffle file cleanup."""
    return session_settings(spark, _LOW_FOOTPRINT_CONF)


def stage(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialise a DataFrame and read it back, so that the result survives executor loss.

    The staged table is deleted when ``scratch`` is cleaned up. Without ``scratch`` it is retained,
    so that lazily evaluated results can still read it.
    """
    with low_footprint_conf(df.sparkSession):
        return (scratch or Scratch(df.sparkSession)).stage(df)
