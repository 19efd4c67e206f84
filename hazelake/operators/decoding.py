"""Parse raw JSON response bodies into typed readings."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    forall,
    from_json,
    get,
    inline_outer,
    isnotnull,
    left,
    lit,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType

from hazelake import schemas
from hazelake.config import FAILED
from hazelake.functions.filing import run_date

# Parse strict JSON of any size. By default the parser rejects strings over 20 million characters.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# from_json ignores text after the first JSON value and coerces a single object to an array. To
# detect both, each body is wrapped as the first element of a two-element array, followed by a
# sentinel. The array's key and the sentinel use a random token, so a body cannot forge the wrapper
# through JSON injection.
_WRAPPER_KEY = f"seal_{token_hex(16)}"
_FRAME_START = f'{{"{_WRAPPER_KEY}":['
_FRAME_END = f',[{{"timestamp":"{_WRAPPER_KEY}"}}]]}}'
_WRAPPER_SCHEMA = schemas.struct(
    **{_WRAPPER_KEY: ArrayType(ArrayType(schemas.READING))}, misfit=schemas.STRING
)

# In string fields, from_json reformats numbers (12.50 becomes 12.5) and rejects very long ones
# unless they are quoted first. A quote between a letter and a colon can only close a field name.
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_FRACTION = r"\.\d++"
_EXPONENT = r"[eE][+-]?\d++"
_NON_ROUNDTRIP_NUMBER = (
    rf"{_INTEGER}(?:{_FRACTION}(?:{_EXPONENT})?+|{_EXPONENT}|(?<=-0|\d{{20}}))"
)
_FIELD_WITH_NON_ROUNDTRIP_NUMBER = (
    rf'"(?=\s*+:\s*+({_NON_ROUNDTRIP_NUMBER}))(?<=\w")(?<!"id")\s*+:\s*+\1'
)

# from_json also coerces objects and arrays to strings. This matches the opening quote of a string
# literal that could be mistaken for one.
_QUOTE_BEFORE_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'


def with_run_date(runs_df: DataFrame) -> DataFrame:
    """Replace each run's ``logical_date`` with its ``run_date`` partition value."""
    partition_date = run_date(col("logical_date"), col("as_of"))
    return runs_df.withColumn("run_date", partition_date).drop("logical_date")


def decode(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` and add a ``readable`` flag and a ``readings`` array.

    A body is readable if it is a single well-formed JSON array of objects that match the reading
    schema. Unknown fields are ignored. An unreadable body yields null readings, never a partial
    result, whereas an empty response yields an empty array. Parsing requires no shuffle.
    """
    quoted_body = regexp_replace("body", _FIELD_WITH_NON_ROUNDTRIP_NUMBER, '":"$1"')
    # The generator blocks predicate pushdown from later filters, so each body is parsed once.
    parsed_df = responses_df.select(
        "*", inline_outer(array(_parse_wrapped_json(quoted_body)))
    )
    readings = get(_WRAPPER_KEY, 0)
    sentinel = get(get(_WRAPPER_KEY, 1), 0)["timestamp"]
    # Reparse only bodies with a string field that starts with a bracket. Prefixing such string
    # literals with a space distinguishes them from coerced objects and arrays.
    reparsed = _parse_wrapped_json(
        regexp_replace(quoted_body, _QUOTE_BEFORE_BRACKET, '" ')
    )
    has_coerced_json = when(
        exists(readings, _has_bracketed_text),
        exists(get(reparsed[_WRAPPER_KEY], 0), _has_bracketed_text),
    )
    is_readable = (
        (sentinel == _WRAPPER_KEY)
        & col("misfit").isNull()
        & forall(readings, isnotnull)
        & ~has_coerced_json.otherwise(False)
    )
    return (
        parsed_df.withColumn("readable", is_readable.eqNullSafe(True))
        .withColumn("readings", when(col("readable"), readings))
        .drop(*_WRAPPER_SCHEMA.names)
    )


def summarize_scan_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return each run's ``n_readings`` and response ``status`` (read, empty or failed)."""
    n_readings = array_size("readings")
    status = (
        when(~col("readable"), FAILED).when(n_readings == 0, "empty").otherwise("read")
    )
    return decoded_df.select(
        "run_id", status.alias("status"), n_readings.alias("n_readings")
    )


def explode_readings(decoded_df: DataFrame) -> DataFrame:
    """Explode readable responses into one row per reading, with its position in the response."""
    readings_df = decoded_df.select(
        "run_id", posexplode("readings").alias("record_pos", "reading")
    )
    return readings_df.select("run_id", "record_pos", "reading.*")


def extract_reading_headers(readings_df: DataFrame) -> DataFrame:
    """Flatten each reading's header fields, without casting them, and add its entry count."""
    return readings_df.select(
        "run_id",
        "record_pos",
        col("id").alias("reading_id"),
        col("timestamp").alias("raw_timestamp"),
        col("sensor.id").alias("sensor_id"),
        col("sensor.sensor_type.name").alias("sensor_model"),
        "sensor.sensor_type.manufacturer",
        col("location.id").alias("location_id"),
        "location.latitude",
        "location.longitude",
        "location.indoor",
        "location.country",
        coalesce(array_size("sensordatavalues"), lit(0)).alias("n_entries"),
    )


def _parse_wrapped_json(body: Column) -> Column:
    return from_json(
        concat(lit(_FRAME_START), body, lit(_FRAME_END)), _WRAPPER_SCHEMA, JSON_OPTIONS
    )


def _has_bracketed_text(reading: Column) -> Column:
    """Check whether any string field of the reading starts with ``{`` or ``[``."""
    sensor_type = reading.sensor.sensor_type
    location = reading.location
    header_fields = array(
        reading.timestamp,
        sensor_type["name"],
        sensor_type.manufacturer,
        location.latitude,
        location.longitude,
        location.altitude,
        location.indoor,
        location.country,
    )
    entries = coalesce(reading.sensordatavalues, array())
    string_fields = concat(header_fields, entries.value_type, entries.value)
    return exists(
        string_fields,
        lambda value: value.isNotNull() & left(value, lit(1)).isin("{", "["),
    )
