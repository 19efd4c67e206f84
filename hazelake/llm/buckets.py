"""Pairwise matching within hash buckets of any size.

A bucket is the set of rows with the same ``table`` and ``key``. An oversized bucket is split into
blocks, and each pair of blocks forms a *tile*, so that every pair of members is compared exactly
once and no tile holds more than two blocks. Candidate pairs exist only as temporary index arrays
within a task. The task emits one row per matched member, with its link count and its root in a
spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from hazelake.llm.batches import lengths_to_offsets, slice_by_weight
from hazelake.llm.components import union_in_place
from hazelake.operators.selection import join_aggregates
from hazelake.session import get_shuffle_partitions

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a batch and returns a function that filters pairs of row indices down to the matches.
PairFilterFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], Pairs]
]

BUCKET_KEY = ("table", "key")
_TILE_KEY = (*BUCKET_KEY, "low_block", "high_block")
_PAIRS_PER_BATCH = 1 << 16


def assign_tiles(
    members_df: DataFrame, block_size: int, having: Column | None = None
) -> DataFrame:
    """Replicate each member (``table``, ``key``, ``id``) once for every tile it belongs to.

    ``having`` is an aggregate predicate that selects the buckets to keep. It costs a shuffle,
    which is worthwhile when large columns are joined to the members afterwards.
    """
    bucket_filter = count("*") > block_size if having is None else having
    sizes_df = members_df.groupBy(*BUCKET_KEY).agg(
        when(bucket_filter, count("*")).alias("size")
    )
    sizes_df = sizes_df.filter(col("size").isNotNull())
    with_size_df = join_aggregates(
        members_df, sizes_df, BUCKET_KEY, "left" if having is None else "inner"
    )
    n_blocks = ceil(coalesce("size", lit(1)) / block_size).cast("int")
    tiled_df = with_size_df.withColumn("own", pmod(F.hash("id"), n_blocks))
    tiled_df = tiled_df.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    return tiled_df.select(
        *members_df.columns,
        least("own", "other").alias("low_block"),
        greatest("own", "other").alias("high_block"),
        (col("own") > col("other")).alias("is_high"),
    )


def link_within_tiles(tiles_df: DataFrame, check: PairFilterFactory) -> DataFrame:
    """Return ``id``, ``root`` and ``n_links`` for the members that ``check`` matches within a tile.

    A member represents ``copies`` rows, so links to it are weighted by ``copies``. An id can appear
    in several output rows: it is connected to each of its roots, and its counts are additive.
    """
    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), *_TILE_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_TILE_KEY, "is_high")
    return sorted_df.mapInArrow(
        partial(_build_spanning_forests, check=check),
        "id long, root long, n_links long",
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], check: PairFilterFactory
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        ids, member_indices = np.unique(batch["id"].to_numpy(), return_inverse=True)
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        filter_pairs = check(batch)
        for candidates in _generate_candidate_pairs(batch):
            a, b = filter_pairs(*candidates)
            np.add.at(n_links, member_indices[a], copies[b])
            np.add.at(n_links, member_indices[b], copies[a])
            union_in_place(roots, member_indices[a], member_indices[b])
        forest = pa.record_batch({"id": ids, "root": ids[roots], "n_links": n_links})
        yield forest.filter(n_links > 0)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans a batch boundary."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_start := _find_tile_starts(buffered)[-1]:
            yield buffered[:last_start]
            buffered = buffered[last_start:]
    if buffered is not None:
        yield buffered


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in _TILE_KEY], axis=0
    )
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _generate_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield row index pairs: all pairs in a single-block tile, otherwise low rows by high rows."""
    tile_starts = _find_tile_starts(batch)
    tile_sizes = np.diff(tile_starts, append=len(batch))
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    row_indices = np.arange(len(batch))
    tile_end = np.repeat(tile_starts + tile_sizes, tile_sizes)
    n_high = np.repeat(
        np.add.reduceat(is_high.astype(np.int64), tile_starts), tile_sizes
    )
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    pairs_per_row = np.where(
        is_single_block, tile_end - row_indices - 1, np.where(is_high, 0, n_high)
    )
    for row_slice in slice_by_weight(pairs_per_row, _PAIRS_PER_BATCH):
        counts = pairs_per_row[row_slice]
        end_offsets = lengths_to_offsets(counts)[1:]
        right_indices = np.arange(end_offsets[-1]) + np.repeat(
            tile_end[row_slice] - end_offsets, counts
        )
        yield np.repeat(row_indices[row_slice], counts), right_indices
