"""Checkpoint and trigger configuration shared by all streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazelake.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``write_batch``.

    A batch is retried after a failure, so ``write_batch`` must be idempotent.

    Args:
        checkpoint_dir: The checkpoint location that the query saves progress to and resumes from.
        trigger_interval: The time between micro-batches. If omitted, the query processes all
            available data and stops.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    with session_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
    ):
        return writer.foreachBatch(write_batch).start()
