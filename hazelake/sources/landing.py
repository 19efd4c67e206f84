"""The landing zone: a directory where fetchers write one JSON file per run.

Two file formats are supported:

* an envelope, ``{"run_id", "job_id", "logical_date", "as_of", "body"}``, whose body is the
  response text; or
* the raw response. The file name is then used as the run id and its modification time as ``as_of``.

Fetchers should write to a dot-prefixed temporary file and rename it once it is complete.
Spark skips empty files and cannot read file names containing a colon; such runs need an envelope.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    from_json,
    get_json_object,
    inline_outer,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    url_decode,
    when,
)

from hazelake import schemas
from hazelake.functions.times import to_utc_ntz
from hazelake.operators.decoding import JSON_OPTIONS
from hazelake.session import repartition_by_run
from hazelake.sources.folders import (
    make_if_mounted,
    create_small_file_session,
    create_stream_reader,
)
from hazelake.sources.scratch import Scratch
from hazelake.sources.small_files import write_text_files

DEFAULT_JOB_ID = "air_ingest"

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ENVELOPE_SCHEMA = schemas.struct(schemas.FEED_PAYLOAD, misfit=schemas.STRING)
# Matches the run_id field even in a truncated envelope. Quotes inside the body are always escaped.
_RUN_ID_FIELD_PATTERN = r'(?s)\A\s*+\{.*?(?<!\\)("run_id"\s*+:\s*+"(?:[^"\\]++|\\.)*+")'


def land_payloads(payloads: DataFrame, folder: str) -> None:
    """Write fetched responses to a landing zone as one envelope file per run."""
    payloads = payloads.select(schemas.FEED_PAYLOAD.names)
    options = {"timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT}
    if mounted_path := make_if_mounted(payloads.sparkSession, folder):
        envelopes = payloads.select(to_json(struct("*"), options).alias("text"))
        file_name = format_string(
            f"part-%s-{uuid4().hex}.json", sha2("text", 256).substr(1, 32)
        )
        write_text_files(envelopes, mounted_path, file_name, concat("text", lit("\n")))
    else:
        repartition_by_run(payloads).write.options(maxRecordsPerFile=1, **options).json(
            folder, "append"
        )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per landed file, parsed by :func:`parse_landed_files`.

    Raises an error if the directory does not exist.
    """
    return parse_landed_files(
        _with_file_metadata(
            spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        )
    )


def stream_landed(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream landed files, oldest first. Pass each micro-batch to :func:`parse_landed_files`."""
    reader = create_stream_reader(create_small_file_session(spark), max_files)
    return _with_file_metadata(
        reader.text(folder, wholetext=True, recursiveFileLookup=True)
    )


def parse_landed_files(files_df: DataFrame) -> DataFrame:
    """Parse each landed file into a run record with its ``body``, without a shuffle.

    A run may be delivered more than once; ``delivery`` orders the duplicates. A malformed envelope
    gets a null body, so its run fails, under its original run id if that can be recovered.
    """
    envelope = from_json("content", _ENVELOPE_SCHEMA, JSON_OPTIONS)
    # Spark cannot collapse later projections into a generator, so each file is parsed only once.
    parsed_df = files_df.select("*", inline_outer(array(envelope)))
    run_id_json = concat(
        lit("{"), regexp_extract("content", _RUN_ID_FIELD_PATTERN, 1), lit("}")
    )
    envelope_run_id = coalesce("run_id", get_json_object(run_id_json, "$.run_id"))
    as_of = coalesce("as_of", "landed_at").alias("as_of")
    body = when(envelope_run_id.isNull(), col("content")).when(
        col("misfit").isNull(), col("body")
    )
    return parsed_df.select(
        coalesce(envelope_run_id, "name").alias("run_id"),
        coalesce("job_id", lit(DEFAULT_JOB_ID)).alias("job_id"),
        "logical_date",
        as_of,
        body.alias("body"),
        struct(as_of, "landed_at", "path").alias("delivery"),
    )


def keep_latest_deliveries(deliveries: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate staged rows, keeping the latest ``delivery`` of each run.

    Redeliveries are rare, so they are identified from two narrow columns and removed with an
    anti-join, which avoids a large shuffle. The result depends on a table staged in ``scratch``.
    """
    by_run = deliveries.groupBy(col("run_id").alias("repeated_id"))
    latest_df = by_run.agg(
        F.max("delivery").alias("latest"), count("*").alias("n_deliveries")
    )
    duplicates_df = scratch.stage(latest_df.filter("n_deliveries > 1"))
    is_superseded = expr("run_id = repeated_id AND delivery < latest")
    return deliveries.join(duplicates_df, is_superseded, "left_anti").drop("delivery")


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    # Spark percent-encodes file names. Escape plus signs, which url_decode would turn into spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files_df.select(
        col("value").alias("content"),
        regexp_replace(file_name, r"\.json(\.\w+)?$", "").alias("name"),
        col("_metadata.file_path").alias("path"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
    )
