"""Deduplication across micro-batches, backed by a table instead of the streaming state store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazelake import schemas
from hazelake.operators.selection import any_of
from hazelake.sources.scratch import Scratch, has_rows
from hazelake.sources.table import Table


@dataclass(frozen=True)
class DedupKey:
    """The columns that identify duplicate rows across batches.

    Attributes:
        key: Non-null key columns. Rows with the same key either arrive in the same batch or are
            duplicates.
        day: A low-cardinality key column to partition by, such as a date. A batch reads only the
            partitions for its own days.
        time: An optional key column that increases within a day. A batch reads only the keys
            within its own time range.
    """

    key: Sequence[str]
    day: str
    time: str | None = None


def deduplicate_across_batches(
    batch_df: DataFrame,
    batch_id: int,
    dedup_key: DedupKey,
    folder: str,
    scratch: Scratch,
) -> DataFrame:
    """Return the rows of a staged batch whose key did not appear in an earlier batch.

    Seen keys are stored in ``folder`` with their batch ID, so a retry returns the same rows. Keys
    never expire, and a batch reads only the partitions for its own days. The result is staged in
    ``scratch``.
    """
    key_columns = list(dedup_key.key)
    schema = schemas.struct(
        batch_df.select(key_columns).schema, batch_number=schemas.LONG
    )
    sort_column = dedup_key.time or dedup_key.day
    seen_keys_table = Table(
        batch_df.sparkSession, folder, schema, dedup_key.day, sort_by=[sort_column]
    )
    if has_rows(batch_df) and seen_keys_table.exists():
        bounds = (agg_fn(sort_column).cast(schemas.STRING) for agg_fn in (F.min, F.max))
        daily_ranges = batch_df.groupBy(dedup_key.day).agg(*bounds)
        in_batch_range = any_of(
            (col(dedup_key.day) == day) & col(sort_column).between(lower, upper)
            for day, lower, upper in daily_ranges.collect()
        )
        seen_keys = seen_keys_table.read().filter(
            in_batch_range & (col("batch_number") < batch_id)
        )
        # Semi-join first so that a small batch can scan the seen keys without shuffling them.
        batch_df = scratch.stage(
            batch_df.join(
                seen_keys.join(batch_df, key_columns, "left_semi"),
                key_columns,
                "left_anti",
            )
        )
    if has_rows(batch_df):
        seen_keys_table.append(
            batch_df.select(
                *key_columns, lit(batch_id).alias("batch_number")
            ).distinct()
        )
    return batch_df
