"""Write large numbers of small files to a mounted (``file:``) directory directly from tasks.

On such paths, Spark's writer spawns a ``chmod`` process for each directory, file and checksum
unless the Hadoop native library is available, and the driver then commits the files serially. In
this module, each task instead writes to a hidden temporary file and renames it once complete. File
names are derived from the data, so task retries are idempotent.

This module never deletes files itself. Partitions that cannot be replaced by writing a single file
fall back to Spark's dynamic partition overwrite, as do all partitions on other file systems.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby, pairwise
from operator import and_, itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from hazelake.functions.filing import partition_path
from hazelake.session import get_shuffle_partitions
from hazelake.sources.folders import make_if_mounted
from hazelake.sources.scratch import Scratch, has_rows
from hazelake.sources.table import dynamic_overwrite_writer

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ROWS_PER_FILE = 200_000

# The (partition directory, file name, content) of each file that a task produces.
EncodedFiles = Iterator[tuple[str, str, bytes]]


def write_text_files(df: DataFrame, mounted: str, name: Column, text: Column) -> None:
    """Write each row's ``text`` to the file ``name`` in a mounted directory, without a shuffle."""
    files_df = df.select(name, text.cast("binary"))
    files_df.foreach(lambda row: _write_atomically(Path(mounted, row[0]), row[1]))


def overwrite_text_partitions(
    df: DataFrame, path: str, partitions: Mapping[str, Column], text: str
) -> None:
    """Overwrite each row's partition with a file containing its ``text`` column and a newline."""

    def cast_to_binary(small_df: DataFrame) -> DataFrame:
        return small_df.select("folder", col(text).cast("binary").alias("content"))

    with Scratch(df.sparkSession) as scratch:
        output_df = df.withColumns(partitions).select(text, *partitions)
        remaining_df = _write_small_partitions(
            output_df,
            path,
            [*partitions],
            1,
            cast_to_binary,
            _encode_text_files,
            scratch,
        )
        if remaining_df is not None:
            dynamic_overwrite_writer(remaining_df, *partitions).text(path, lineSep="\n")


def overwrite_parquet_partitions(
    df: DataFrame,
    path: str,
    partitions: Mapping[str, Column],
    sort_by: Sequence[str],
    versioned: bool,
) -> None:
    """Overwrite the partitions in ``df``, usually with one Parquet file sorted by ``sort_by``.

    If ``versioned`` is set, file names include a content hash so that streaming readers detect
    changes. Otherwise, files are overwritten under a fixed name, which is cheaper. ``df`` is
    evaluated several times, so stage it if it is expensive to compute.
    """

    def repartition_and_sort(small_df: DataFrame) -> DataFrame:
        shuffled_df = small_df.repartition(
            get_shuffle_partitions(df.sparkSession), "folder"
        )
        # Partition paths share a common prefix, so sorting by hash first speeds up comparisons.
        return shuffled_df.sortWithinPartitions(xxhash64("folder"), "folder", *sort_by)

    with Scratch(df.sparkSession) as scratch:
        output_df = df.withColumns(partitions)
        encode = partial(_encode_parquet_files, versioned=versioned)
        remaining_df = _write_small_partitions(
            output_df,
            path,
            [*partitions],
            _MAX_ROWS_PER_FILE,
            repartition_and_sort,
            encode,
            scratch,
        )
        if remaining_df is not None:
            dynamic_overwrite_writer(remaining_df, *partitions).parquet(path)


def _write_small_partitions(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    max_rows: int,
    prepare: Callable[[DataFrame], DataFrame],
    encode: Callable[[Iterator[pa.RecordBatch]], EncodedFiles],
    scratch: Scratch,
) -> DataFrame | None:
    """Write the partitions that a single small file can replace and return any remaining rows."""
    mounted = make_if_mounted(df.sparkSession, path)
    if mounted is None:
        return df
    path_safe_checks = (
        col(name).cast("string").rlike(r"\A[\w-]+\z") for name in partition_columns
    )
    is_eligible = reduce(and_, path_safe_checks, col("count") <= max_rows).eqNullSafe(
        True
    )
    folder = partition_path(".", {name: col(name) for name in partition_columns}).alias(
        "folder"
    )
    ineligible_df = scratch.stage(
        df.groupBy(*partition_columns).count().filter(~is_eligible).select(folder)
    )
    with_folder_df = df.select("*", folder)
    small_df = prepare(
        with_folder_df.join(ineligible_df, "folder", "left_anti").drop(
            *partition_columns
        )
    )
    write_batches = partial(_write_files, mounted=mounted, encode=encode)
    skipped_df = scratch.stage(small_df.mapInArrow(write_batches, "folder string"))
    if has_rows(ineligible_df) or has_rows(skipped_df):
        return with_folder_df.join(
            ineligible_df.union(skipped_df), "folder", "left_semi"
        ).select(df.columns)
    return None


def _write_files(
    batches: Iterator[pa.RecordBatch], mounted: str, encode: Callable[..., EncodedFiles]
) -> Iterator[pa.RecordBatch]:
    """Write each file unless its directory contains other files; yield the skipped directories."""
    skipped_folders = []
    for folder, name, content in encode(batches):
        partition_dir = Path(mounted, folder)
        existing_files = partition_dir.iterdir() if partition_dir.is_dir() else ()
        if all(file.name == name or file.suffix == ".draft" for file in existing_files):
            _write_atomically(partition_dir / name, content)
        else:
            skipped_folders.append(folder)
    yield pa.record_batch({"folder": pa.array(skipped_folders, pa.string())})


def _encode_text_files(batches: Iterator[pa.RecordBatch]) -> EncodedFiles:
    for batch in batches:
        for folder, content in zip(batch["folder"], batch["content"]):
            yield folder.as_py(), "part-00000.txt", (content.as_py() or b"") + b"\n"


def _encode_parquet_files(
    batches: Iterator[pa.RecordBatch], versioned: bool
) -> EncodedFiles:
    for folder, group in groupby(_split_batches_by_folder(batches), itemgetter(0)):
        table = pa.Table.from_batches(batch for _, batch in group).combine_chunks()
        pq.write_table(table, buffer := pa.BufferOutputStream(), store_schema=False)
        content = buffer.getvalue().to_pybytes()
        version = sha256(content).hexdigest()[:32] if versioned else "00000"
        yield folder, f"part-{version}.snappy.parquet", content


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_folders = pc.run_end_encode(batch["folder"])
        data = batch.drop_columns("folder")
        row_ranges = pairwise([0, *encoded_folders.run_ends.to_pylist()])
        for folder, (start, end) in zip(encoded_folders.values.to_pylist(), row_ranges):
            yield folder, data[start:end]


def _write_atomically(file_path: Path, content: bytes) -> None:
    if not file_path.parent.is_dir():
        file_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = file_path.with_name(f".{uuid4().hex}.draft")
    temp_path.write_bytes(content)
    temp_path.replace(file_path)
