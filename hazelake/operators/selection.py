"""Skew-resistant helpers for selecting, counting and enriching rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from hazelake.schemas import LONG

# The order in which measurements were ingested. Determines which row deduplication keeps.
DELIVERY_ORDER = ("as_of", "run_id", "record_pos", "value_pos")

_ROW_NUMBER_BUCKETS = 4096


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow for thousands of terms."""
    terms = list(conditions) or [lit(False)]
    mid = len(terms) // 2
    return any_of(terms[:mid]) | any_of(terms[mid:]) if mid else terms[0]


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = DELIVERY_ORDER
) -> DataFrame:
    """Return the first row per key, using partial aggregation before the shuffle."""
    return _select_one_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = DELIVERY_ORDER
) -> DataFrame:
    """Return the last row per key, using partial aggregation before the shuffle."""
    return _select_one_per_key(df, key, order_by, max_by)


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``aggregates``, which has one row per ``key``. The join is null-safe.

    A plain join would reuse the aggregate's partitioning and send all rows of a hot key to one
    task. A struct join key forces a separate shuffle of the aggregates, which lets Spark either
    broadcast them if they are small enough or split the skewed partition.
    """
    keyed = aggregates.withColumn("summary_key", struct(*key)).drop(*key)
    return df.join(keyed, struct(*key) == col("summary_key"), how).drop("summary_key")


def count_rows_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows for each key found in any table, with one count column per keyword argument."""
    labelled = [df.select(key, lit(name).alias("table")) for name, df in tables.items()]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, labelled).groupBy(key).agg(*counts)


def unique_row_number(id_column: str, partition_by: Sequence[str] = ()) -> Column:
    """Return a unique positive number per row, given a column that uniquely identifies rows.

    Rows are numbered within hash buckets, and the buckets' sequences are interleaved. This leaves
    small gaps, but avoids a global sort and is deterministic across task retries. With
    ``partition_by``, numbering restarts for each value of those columns.
    """
    bucket = pmod(xxhash64(id_column), lit(_ROW_NUMBER_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket, *partition_by).orderBy(id_column))
        .cast(LONG)
    )
    return (row_number - 1) * _ROW_NUMBER_BUCKETS + bucket + 1


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key))
    selected = df.groupBy(*key).agg(
        agg_func(payload, struct(*order_by)).alias("picked")
    )
    return selected.select(*key, "picked.*").select(df.columns)
