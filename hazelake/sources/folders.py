"""Directory and file scan utilities for any Hadoop-compatible file system."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hazelake.session import session_settings, get_shuffle_partitions

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()

_BYTES_PER_TASK = 16 * 2**20
# Approximate number of bytes that can be parsed in the time it takes to open a file.
_OPEN_COST_BYTES = 32 * 2**10
_scan_settings_lock = Lock()
_active_scan_contexts: Counter[SparkSession] = Counter()
_scan_settings: dict[SparkSession, ExitStack] = {}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_if_mounted(spark: SparkSession, folder: str) -> str | None:
    """Create a directory and return its local path, or return None if its scheme is not ``file``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() != "file":
        return None
    file_system.mkdirs(hadoop_path)
    return uri.getPath()


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file. Spark's readers skip names that start with an underscore."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    file_system.createNewFile(hadoop_path)


def list_marked_folders(
    spark: SparkSession, parent: str, name: str, unless: str
) -> list[str]:
    """Return the sorted names of subdirectories that have marker ``name`` but not ``unless``."""
    escaped_parent = re.sub(r"[][{}*?\\]", r"\\\g<0>", parent)

    def find_dirs_with_marker(marker: str) -> set[str]:
        file_system, pattern = resolve_hadoop_path(
            spark, f"{escaped_parent}/*/{marker}"
        )
        statuses = file_system.globStatus(pattern) or []
        return {status.getPath().getParent().getName() for status in statuses}

    candidates = find_dirs_with_marker(name)
    return sorted(candidates and candidates - find_dirs_with_marker(unless))


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism. By default, Spark uses a task per run directory."""
    with _listing_lock, session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(get_shuffle_partitions(spark))}
    ):
        yield


@contextmanager
def even_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit scans to 16 MB per task, whether from one file or hundreds.

    By default, a task reads up to 128 MB, which grows to gigabytes once decompressed and sorted for
    a write, but at most 32 files, however small. Row groups and whole-text files are never split.

    Contexts may overlap across threads; the last one to exit restores the session's settings.
    """
    with _scan_settings_lock:
        if not _active_scan_contexts[spark]:
            _scan_settings[spark] = ExitStack()
            _scan_settings[spark].enter_context(
                session_settings(spark, _get_scan_limits(spark))
            )
        _active_scan_contexts[spark] += 1
    try:
        yield
    finally:
        with _scan_settings_lock:
            _active_scan_contexts[spark] -= 1
            if not _active_scan_contexts[spark]:
                del _active_scan_contexts[spark]
                _scan_settings.pop(spark).close()


def _get_scan_limits(spark: SparkSession) -> dict[str, str]:
    sql_conf = spark._jsparkSession.sessionState().conf()
    limits = {
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), _BYTES_PER_TASK
        ),
        "spark.sql.files.openCostInBytes": min(
            sql_conf.filesOpenCostInBytes(), _OPEN_COST_BYTES
        ),
    }
    return {key: str(limit) for key, limit in limits.items()}


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session with the ``listing_in_bulk`` and ``even_scans`` settings always applied.

    A stream plans its micro-batches asynchronously, using the settings of the session that
    created it.
    """
    with even_scans(spark), listing_in_bulk(spark):
        return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader that takes at most ``max_files`` files per batch, oldest first."""
    reader = spark.readStream
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files arriving under a directory, as a stream."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # File streams require a directory or glob, so use a glob that matches only this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return create_stream_reader(spark, max_files).schema(schema).parquet(path)
