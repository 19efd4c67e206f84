"""Parse feed strings into numbers, timestamps and booleans. Malformed input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from hazelake.schemas import DOUBLE, TIMESTAMP_NTZ

# Spark's own cast also accepts Java literals such as 1d and 0x1p3, hence the stricter patterns.
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = rf"(?i)\A{_PADDING}(?:[+-](?=nan))?([+-]?(?:{_DECIMAL}|inf(?:inity)?)|nan){_PADDING}\z"
_NEEDS_NO_CLEANING = r"\A-?\d++\.?\d*+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?\z"


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not blank."""
    return text.isNull() | (text == "")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``nan``, ``inf`` or ``infinity`` as a double.

    Surrounding whitespace and single underscores between digits are allowed.
    """
    cleaned = replace(regexp_extract(text, _NUMBER, 1), lit("_"))
    number_str = when(text.rlike(_NEEDS_NO_CLEANING), text).when(
        text.rlike(_NUMBER), cleaned
    )
    return number_str.try_cast(DOUBLE)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, allowing unpadded fields and repeated spaces."""
    date_str = substring_index(text, " ", 1)
    time_str = substring_index(text, " ", -1)
    return when(
        text.rlike(_TIMESTAMP),
        concat_ws(" ", date_str, time_str).try_cast(TIMESTAMP_NTZ),
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean: false for null, an empty string, ``false`` or any numeric zero; otherwise true."""
    return ~(
        is_blank(text) | text.isin("0", "false") | parse_number(text).eqNullSafe(0)
    )
