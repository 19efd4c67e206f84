"""A sort-merge range join that matches keys to their prefixes, in plain Spark SQL.

The keys that start with a prefix form an interval, and any two such intervals are nested or
disjoint. A sweep line over the sorted keys and interval endpoints therefore needs only a stack:
each interval is pushed at its start and popped at its end, and a key matches exactly the intervals
on the stack.

The key space is range-partitioned into roughly equal row counts, and each range is swept
independently. Intervals are replicated to every range they overlap. Runs of equal keys can be split
across ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    last,
    lit,
    sequence,
    stack,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from hazelake.session import get_shuffle_partitions

_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8
# Boundary keys are truncated to this length. Boundaries affect only load balance, not the result.
_BOUNDARY_BYTES = 256
# This byte never occurs in UTF-8, so appending it to a prefix sorts after all keys with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every prefix of a point's key, shortest first.

    ``points`` needs a string ``key`` and a numeric ``row`` that is unique among equal keys. It is
    scanned several times. ``prefixes`` needs a unique string ``key`` and an ``entry`` column.
    """
    point_columns = points.columns
    key = col("key").cast("binary")
    points = points.select(struct("*").alias("point"), key.alias("key"), "row")
    start = struct(key.alias("key"), lit(-(2**63)).alias("row"))
    end = start.withField("key", concat(key, lit(_UPPER_BOUND_BYTE)))
    boundaries = _sample_range_boundaries(
        points.drop("point").union(prefixes.select(key, lit(0)))
    )

    overlapping_ranges = sequence(
        _find_range_index(start, boundaries), _find_range_index(end, boundaries)
    )
    interval_events_df = prefixes.withColumn(
        "range", explode(overlapping_ranges)
    ).select(
        "range",
        "entry",
        stack(lit(2), start["key"], lit(1), end["key"], lit(-1)).alias("key", "move"),
    )
    point_range = _find_range_index(struct("key", "row"), boundaries)
    point_events_df = points.select(
        point_range.alias("range"), "point", "key", lit(0).alias("move")
    )

    sweep_window = Window.partitionBy("range").orderBy("key", desc("move"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("move").over(sweep_window).cast("int")
    max_depth = (
        interval_events_df.select(depth.alias("depth")).agg(F.max("depth")).first()[0]
        or 1
    )
    # A push overwrites the stack slot at the new depth; a pop only decrements the depth.
    push_depth = when(col("move") == 1, col("depth"))
    stack_slots = [
        last(when(push_depth == level, col("entry")), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    events_df = interval_events_df.unionByName(
        point_events_df, allowMissingColumns=True
    ).withColumn("depth", depth)
    events_df = events_df.withColumn(
        "stack", F.slice(array(*stack_slots), 1, col("depth"))
    )
    return events_df.filter("move = 0").select(
        *(f"point.{name}" for name in point_columns), "stack"
    )


def _sample_range_boundaries(keys_df: DataFrame) -> list[tuple[bytes, int]]:
    """Estimate range partition boundaries over (``key``, ``row``) from a bounded sample."""
    sample_size = (
        get_shuffle_partitions(keys_df.sparkSession)
        * _RANGES_PER_TASK
        * _SAMPLES_PER_RANGE
    )
    sampled_df = keys_df.filter(
        xxhash64("key", "row") % (keys_df.count() // sample_size + 1) == 0
    )
    sample = sampled_df.select(substring("key", 1, _BOUNDARY_BYTES), "row").take(
        2 * sample_size
    )
    sorted_sample = sorted((bytes(key), row) for key, row in sample)
    return [(b"", 0), *sorted_sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]


def _find_range_index(sort_key: Column, boundaries: list[tuple[bytes, int]]) -> Column:
    """Count the boundaries less than or equal to ``sort_key`` using binary search."""
    literals = (
        f"named_struct('key', X'{key.hex()}', 'row', {row}L)" for key, row in boundaries
    )
    boundary_array = expr(f"array({', '.join(literals)})")
    strides = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(
            try_element_at(boundary_array, candidate) <= sort_key, candidate
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
