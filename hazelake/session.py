"""Helpers for creating a Spark session and sharing it between independent steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These settings only affect performance; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating per-batch checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingestion exceeds the default cache size of 100 classes, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("hazelake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not coalesce.

    Uses the session's setting. If it is unset in local mode, uses the default parallelism instead,
    because Spark's default of 200 is too high for a single machine.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_by_run(df: DataFrame) -> DataFrame:
    """Hash-partition rows by ``run_id`` to distribute runs across tasks.

    Each run is decoded and written to its own files, so it costs more than its size suggests. The
    partition count is therefore fixed to prevent AQE from coalescing by size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "run_id")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored DataFrame's estimated size is within the broadcast join threshold."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    Returns their results in order. All steps finish before the first failure is raised, so no write
    is still in progress when the caller retries. The steps inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
