"""Exact sets of integer ids, represented as one bitmap per block of 64 consecutive ids.

Grouping by a nearly unique id shuffles every row. The feed assigns measurement ids sequentially,
so each task can pre-aggregate its rows into far fewer bitmaps. Sparse ids give the same results,
but with less reduction in shuffle size.
"""

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from hazelake.operators.selection import any_of
from hazelake.schemas import INT, LONG
from hazelake.sources.scratch import Scratch

_BLOCK_OFFSET_BITS = 6
_MAX_BLOCK_OFFSET = 2**_BLOCK_OFFSET_BITS - 1
_MAX_CELLS, _MAX_RANGES = 4096, 16

# Limits the broadcast to about 30 MB.
_MAX_BROADCAST_IDS = 500_000


def id_block(id_column: str) -> Column:
    """Return the ``id_block`` grouping column."""
    return shiftright(id_column, _BLOCK_OFFSET_BITS).alias("id_block")


def id_bitmap(id_column: str) -> Column:
    """Aggregate the ids of a block into a bitmap with one bit set per distinct id."""
    offset = col(id_column).bitwiseAND(_MAX_BLOCK_OFFSET).cast(INT)
    return bit_or(call_function("shiftleft", lit(1).cast(LONG), offset))


def find_existing_ids(
    batch: DataFrame, history: DataFrame, id_column: str
) -> DataFrame:
    """Return the distinct ids in ``batch`` that also exist in the much larger ``history``.

    Eagerly runs a job to cover the batch's ids with a few narrow ranges. The range predicates are
    pushed down to the history scan, which skips most files because ids increase over time; a
    single old id adds only its own range to the scan. A typical batch is then broadcast so that
    only matching rows are shuffled. Larger batches are joined to the history as bitmaps.
    """
    ranges, n_ids = compute_id_ranges(batch, id_column)
    pruned_history = history.filter(
        any_of(col(id_column).between(*bounds) for bounds in ranges)
    )
    if n_ids <= _MAX_BROADCAST_IDS:
        matches = pruned_history.join(
            broadcast(batch.select(id_column)), id_column, "left_semi"
        )
        return matches.select(id_column).distinct()

    batch_bitmaps, history_bitmaps = (
        df.groupBy(id_block(id_column)).agg(id_bitmap(id_column).alias(name))
        for name, df in {"asked": batch, "stored": pruned_history}.items()
    )
    intersection = col("asked").bitwiseAND(col("stored"))
    return (
        batch_bitmaps.join(history_bitmaps, "id_block")
        .filter(intersection != 0)
        .withColumn("offset", explode(sequence(lit(0), lit(_MAX_BLOCK_OFFSET))))
        .filter(bit_get(intersection, "offset") == 1)
        .select(
            (shiftleft("id_block", _BLOCK_OFFSET_BITS) + col("offset")).alias(id_column)
        )
    )


def compute_id_ranges(
    df: DataFrame, id_column: str
) -> tuple[list[tuple[int, int]], int]:
    """Return a bounded list of ranges covering all ids, split at the widest gaps, and the id count."""
    for bits in range(12, 64, 8):
        cells = df.dropna(subset=[id_column]).groupBy(shiftright(id_column, bits))
        stats_df = cells.agg(F.min(id_column), F.max(id_column), count("*"))
        # Retry with coarser cells if there are too many. The coarsest level always fits the limit.
        if len(cell_stats := stats_df.limit(_MAX_CELLS + 1).collect()) <= _MAX_CELLS:
            break
    cell_stats.sort()
    gaps = [
        (prev_cell[2], next_cell[1]) for prev_cell, next_cell in pairwise(cell_stats)
    ]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [cell_stats[0][1], *chain(*widest_gaps), cell_stats[-1][2]]
        if cell_stats
        else []
    )
    return list(zip(bounds[::2], bounds[1::2])), sum(cell[3] for cell in cell_stats)


def count_duplicates_per_block(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return blocks with duplicate keys. ``n_surplus`` counts the rows after each key's first.

    The last column of ``key`` is the id. The other columns are grouped on unchanged.
    """
    *group_columns, id_column = key
    n_duplicates = count(id_column) - bit_count(id_bitmap(id_column))
    blocks = df.groupBy(*group_columns, id_block(id_column)).agg(
        n_duplicates.alias("n_surplus")
    )
    return blocks.filter("n_surplus > 0")


def find_duplicate_candidates(
    df: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return all rows in blocks that contain a duplicate key.

    When duplicates are rare, this avoids shuffling the remaining rows. The result reads from a
    table staged in ``scratch``.
    """
    blocks = scratch.stage(count_duplicates_per_block(df, key).drop("n_surplus"))
    candidates = df.select("*", id_block(key[-1])).join(
        blocks, blocks.columns, "left_semi"
    )
    return candidates.select(df.columns)
