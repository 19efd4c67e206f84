"""Base class for tables that are updated incrementally from a stream.

Rows may arrive out of order and arbitrarily late; after each micro-batch, a table matches the
result of a batch job over all data received so far. There is deliberately no watermark, because
replays of old runs must be included. Streaming state could then never be evicted, so none is kept:
each micro-batch is aggregated independently and merged into the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hazelake import schemas
from hazelake.sources.scratch import Scratch
from hazelake.streaming import runner
from hazelake.streaming.memory import DedupKey, deduplicate_across_batches


class LiveTable(ABC):
    """A table and its streaming checkpoint, stored under one directory."""

    # Required input columns. A micro-batch is always read in full, so others are pruned up front.
    COLUMNS: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def follow(
        self,
        stream_df: DataFrame,
        trigger_interval: timedelta | None = None,
        once_by: DedupKey | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, process available data and stop.

        If ``once_by`` is set, rows whose key appeared in an earlier batch are dropped.
        """

        def write_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                seen_keys_dir = f"{self.folder}/seen"
                new_df = deduplicate_across_batches(
                    scratch.stage(batch_df), batch_id, once_by, seen_keys_dir, scratch
                )
                self._write(new_df, batch_id)

        input_df = stream_df.select(
            *dict.fromkeys([*self.COLUMNS, *(once_by.key if once_by else ())])
        )
        write_batch = write_deduplicated if once_by else self._write
        return runner.start(
            input_df, write_batch, f"{self.folder}/progress", trigger_interval
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to terminate and return the table."""
        self.follow(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Must be idempotent."""


def hash_bucket(key_column: str, n_buckets: int) -> Column:
    """Return the hash partition column ``bucket`` for a table that is not partitioned by date."""
    return pmod(xxhash64(key_column), lit(n_buckets)).cast(schemas.INT).alias("bucket")
