"""Helpers for UTC TIMESTAMP_NTZ values. All results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    from_utc_timestamp,
    lit,
    month,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    window,
    year,
)

from hazelake.config import HOUR, MICROSECOND
from hazelake.schemas import TIMESTAMP_NTZ, LONG

_ORIGIN = datetime(1, 1, 1)
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret it in the system time zone."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast(TIMESTAMP_NTZ)


def to_utc_ntz(ts_ltz: Column) -> Column:
    """Convert a time-zone-aware Spark timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts_ltz), timestamp_literal(_EPOCH))


def window_start(ts: Column, window_size: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp.

    Spark allows one window per ``select`` or ``groupBy``, and drops rows with a null timestamp.
    """
    return window(ts, f"{window_size // MICROSECOND} microseconds").start


def hour_start(ts: Column) -> Column:
    """Return the hourly :func:`window_start`. ``date_trunc`` would use the session time zone."""
    return window_start(ts, HOUR)


def count_whole_periods(duration: Column, period: timedelta) -> Column:
    """Return the number of whole periods in a duration, truncated towards zero."""
    return call_function("div", duration, lit(period))


def window_index(ts: Column, window_size: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window. Consecutive windows differ by one."""
    return count_whole_periods(ts - timestamp_literal(_ORIGIN), window_size)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast(LONG)


def local_time(ts: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving time."""
    # ``convert_timezone`` gives the same result, but resolves both time zones for every row.
    ts_ltz = timestamp_micros(
        count_whole_periods(ts - timestamp_literal(_EPOCH), MICROSECOND)
    )
    return to_utc_ntz(from_utc_timestamp(ts_ltz, zone))


def date_key(date_col: Column) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return (
        year(date_col).cast(LONG) * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` columns of a date."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns. Monday is weekday 1."""
    iso_weekday = weekday(date_col) + 1
    return {
        "date_key": date_key(date_col),
        **date_parts(date_col),
        "iso_weekday": iso_weekday,
        "is_weekend": iso_weekday > 5,
    }
