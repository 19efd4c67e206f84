"""Continuous ingestion from a landing zone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazelake.config import DEFAULT_THRESHOLDS, RUN_INTERVAL, Thresholds
from hazelake.plans.ingest import ingest_responses, log_outcomes
from hazelake.sources.lake import Lake
from hazelake.sources.landing import parse_landed_files, stream_landed
from hazelake.streaming import runner


def start_ingestion(
    lake: Lake,
    landing_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: timedelta | None = RUN_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest responses as they land. With ``every=None``, process available files and stop.

    Each micro-batch runs the batch ingestion job, so the result does not depend on batch
    boundaries. The checkpoint tracks only the processed files. IDs are deduplicated against the
    fact table itself and never expire, so retrying a failed batch creates no duplicates.
    """

    def ingest_batch(files_df: DataFrame, _batch_id: int) -> None:
        log_outcomes(ingest_responses(lake, parse_landed_files(files_df), thresholds))

    file_stream = stream_landed(lake.spark, landing_dir, max_files)
    return runner.start(
        file_stream, ingest_batch, f"{lake.root}/meta/ingestion_progress", every
    )
