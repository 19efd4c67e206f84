"""The five data quality rules.

Each rule is evaluated on every measurement in a run, including those rejected by other rules. Three
rules are row-level; consistency and uniqueness compare a row with its group's aggregates in the run.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    find_in_set,
    lit,
    max_by,
    shiftleft,
    shiftright,
    when,
)

from hazelake import schemas
from hazelake.config import (
    DEFAULT_THRESHOLDS,
    PM10,
    PM25,
    POLLUTANT_CODES,
    RULES,
    Thresholds,
)
from hazelake.functions.arithmetic import nan_to_null
from hazelake.functions.parsing import is_blank
from hazelake.functions.times import seconds_between
from hazelake.operators.run_groups import GroupCheck, with_group_aggregates

ROW_KEY = ("run_id", "record_pos", "value_pos")

# Fields that must be non-null. ``raw_value`` is also required, but is checked separately.
REQUIRED_FIELDS = (
    "measurement_id",
    "sensor_id",
    "location_id",
    "ts_utc",
    "latitude",
    "longitude",
)

VALIDATION_COLUMNS = ("is_valid", *(f"fails_{rule}" for rule in RULES))

_PAIR_POLLUTANTS = {"p1": PM10, "p2": PM25}


def validate(
    measurements: DataFrame,
    runs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the measurements of ``runs`` with ``run_date``, ``as_of`` and validation results.

    The results are a ``fails_<rule>`` flag per rule, ``is_valid``, and ``reject_reasons`` (the
    comma-separated failed rules, or null). Rows of a normal-sized run end up in the same partition.
    """
    time_error = time_error_code(thresholds)
    failures = {
        "completeness": _any_true(_missing_field_conditions().values()),
        "accuracy": value_error_code(thresholds).isNotNull()
        | position_error_code().isNotNull(),
        "consistency": (time_error == "future") | col("in_inverted_pair"),
        "freshness": time_error == "stale",
        "uniqueness": col("repeats_id_at").isNotNull()
        | col("repeats_grain_at").isNotNull(),
    }
    flagged = with_run_metadata(_with_group_violations(measurements), runs).select(
        *schemas.MEASUREMENT.names,
        *(failures[rule].eqNullSafe(True).alias(f"fails_{rule}") for rule in RULES),
    )
    flags = {rule: col(f"fails_{rule}") for rule in RULES}
    return flagged.withColumns(
        {
            "is_valid": ~_any_true(flags.values()),
            "reject_reasons": _concat_matching_names(flags),
        }
    )


def select_valid(validated: DataFrame) -> DataFrame:
    """Return the measurements that pass all rules, in the silver schema."""
    return validated.filter("is_valid").drop(*VALIDATION_COLUMNS, "reject_reasons")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the measurements that fail any rule, in the quarantine schema."""
    return validated.filter("NOT is_valid").drop(*VALIDATION_COLUMNS)


def is_rejected_by(rule: str) -> Column:
    """Check whether a quarantined row's ``reject_reasons`` include ``rule``."""
    return find_in_set(lit(rule), col("reject_reasons")) > 0


def with_run_metadata(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_date`` and ``as_of`` to each row. Rows with no matching run are dropped."""
    return df.join(runs.select("run_id", "run_date", "as_of"), "run_id")


def is_plausible_value(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check whether ``value`` is within the concentration range of a working sensor."""
    return col("value").between(0, thresholds.max_value)


def value_error_code(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return ``not_numeric``, ``negative``, ``too_high`` or null. Blanks fail only completeness."""
    value = nan_to_null(col("value"))
    return (
        when(~is_blank(col("raw_value")) & value.isNull(), "not_numeric")
        .when(value < 0, "negative")
        .when(value > thresholds.max_value, "too_high")
    )


def position_error_code() -> Column:
    """Return ``impossible`` if out of range, ``origin`` for (0, 0), i.e. no GPS fix, or null."""
    latitude = nan_to_null(col("latitude"))
    longitude = nan_to_null(col("longitude"))
    is_out_of_range = (F.abs(latitude) > 90) | (F.abs(longitude) > 180)
    return when(is_out_of_range, "impossible").when(
        (latitude == 0) & (longitude == 0), "origin"
    )


def time_error_code(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return ``stale``, ``future`` or null, relative to the run's ``as_of`` timestamp."""
    age = col("as_of") - col("ts_utc")
    is_stale = age > lit(thresholds.max_age)
    is_future = age < lit(-thresholds.future_tolerance)
    return when(is_stale, "stale").when(is_future, "future")


def find_incomplete(measurements: DataFrame) -> DataFrame:
    """Return measurements that lack required fields, listed in ``missing_fields``."""
    conditions = _missing_field_conditions()
    missing_fields = _concat_matching_names(conditions).alias("missing_fields")
    return measurements.filter(_any_true(conditions.values())).select(
        *ROW_KEY, missing_fields
    )


def find_inaccurate(
    measurements: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return measurements with a ``value_problem``, a ``position_problem`` or both."""
    error_codes = {
        "value_problem": value_error_code(thresholds),
        "position_problem": position_error_code(),
    }
    flagged = measurements.withColumns(error_codes).select(
        *ROW_KEY, "raw_value", *error_codes
    )
    return flagged.dropna(how="all", subset=list(error_codes))


def find_stale_or_future(
    measurements: DataFrame,
    runs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return stale or future-dated measurements with their age in seconds."""
    flagged = with_run_metadata(measurements, runs).select(
        *ROW_KEY,
        "sensor_id",
        "ts_utc",
        seconds_between(col("ts_utc"), col("as_of")).alias("age_seconds"),
        time_error_code(thresholds).alias("problem"),
    )
    return flagged.dropna(subset=["problem"])


def find_inverted_pairs(measurements: DataFrame) -> DataFrame:
    """Return each run, sensor and timestamp whose last PM2.5 value exceeds its last PM10 value.

    PM10 includes PM2.5, so a working sensor cannot report this.
    """
    check = _build_timestamp_check()
    pair_columns = [
        column
        for prefix in _PAIR_POLLUTANTS
        for column in (
            _unpack_record_pos(col(f"{prefix}_place")).alias(f"{prefix}_record_pos"),
            _unpack_value_pos(col(f"{prefix}_place")).alias(f"{prefix}_value_pos"),
            col(f"{prefix}_value"),
        )
    ]
    return (
        check.summarise(measurements)
        .filter(_is_inverted())
        .select(*check.key, *pair_columns)
    )


def find_duplicates(measurements: DataFrame) -> DataFrame:
    """Return duplicates by id or grain within a run, with the first occurrence's ``record_pos``.

    The grain is sensor, timestamp and pollutant.
    """
    first_positions = {
        "id_first_record_pos": _unpack_record_pos(col("repeats_id_at")),
        "grain_first_record_pos": _unpack_record_pos(col("repeats_grain_at")),
    }
    flagged = _with_group_violations(measurements).withColumns(first_positions)
    return flagged.dropna(how="all", subset=list(first_positions)).select(
        *ROW_KEY, "measurement_id", *first_positions
    )


def _with_group_violations(measurements: DataFrame) -> DataFrame:
    """Add the results of checks that compare rows within a run.

    For a duplicate, ``repeats_id_at`` and ``repeats_grain_at`` hold the packed position of the
    first occurrence. ``in_inverted_pair`` flags both rows of an inverted pair.
    """
    position = _pack_position()
    id_first_pos = col("id_first_place")
    grain_first_pos = coalesce(
        *(
            when(_is_pollutant(code), col(f"{code}_first_place"))
            for code in POLLUTANT_CODES
        )
    )
    in_pair = (position == col("p1_place")) | (position == col("p2_place"))
    return with_group_aggregates(
        measurements, [_build_id_check(), _build_timestamp_check()]
    ).select(
        *measurements.columns,
        when(position > id_first_pos, id_first_pos).alias("repeats_id_at"),
        when(_has_grain() & (position > grain_first_pos), grain_first_pos).alias(
            "repeats_grain_at"
        ),
        (_is_inverted() & in_pair).alias("in_inverted_pair"),
    )


def _build_id_check() -> GroupCheck:
    """Build the check that locates each id's first row in its run. Null ids are not duplicates."""
    first_position = F.min(when(col("measurement_id").isNotNull(), _pack_position()))
    aggregates = {"id_first_place": first_position, "n_copies": count("measurement_id")}
    return GroupCheck(
        ["measurement_id", "run_id"], aggregates, at_fault=col("n_copies") > 1
    )


def _build_timestamp_check() -> GroupCheck:
    """Build the check for duplicate pollutants and inverted pairs per run, sensor and timestamp."""
    position = _pack_position()
    has_value = col("value").isNotNull()
    first_positions = {
        f"{code}_first_place": F.min(when(_is_pollutant(code), position))
        for code in POLLUTANT_CODES
    }
    aggregates = {"n_rows": count("*"), **first_positions}
    for prefix, code in _PAIR_POLLUTANTS.items():
        position_with_value = when(_is_pollutant(code) & has_value, position)
        aggregates[f"{prefix}_place"] = F.max(position_with_value)
        aggregates[f"{prefix}_value"] = max_by("value", position_with_value)
    n_pollutants = sum(
        col(name).isNotNull().cast(schemas.INT) for name in first_positions
    )
    has_duplicates = _has_grain() & (col("n_rows") > n_pollutants)
    return GroupCheck(
        ["run_id", "sensor_id", "ts_utc"], aggregates, _is_inverted() | has_duplicates
    )


def _has_grain() -> Column:
    """Check that sensor and timestamp are set. Other rows form pairs but are not grain duplicates."""
    return col("sensor_id").isNotNull() & col("ts_utc").isNotNull()


def _is_inverted() -> Column:
    return nan_to_null(col("p2_value")) > col("p1_value")


def _missing_field_conditions() -> dict[str, Column]:
    null_checks = {name: col(name).isNull() for name in REQUIRED_FIELDS}
    return {**null_checks, "raw_value": is_blank(col("raw_value"))}


def _is_pollutant(pollutant_code: str) -> Column:
    return col("pollutant_code") == pollutant_code


def _pack_position() -> Column:
    """Pack a row's position in its run into a long for hash aggregation; a struct forces a sort."""
    return shiftleft(col("record_pos").cast(schemas.LONG), 32) + col("value_pos")


def _unpack_record_pos(packed_position: Column) -> Column:
    return shiftright(packed_position, 32).cast(schemas.INT)


def _unpack_value_pos(packed_position: Column) -> Column:
    return packed_position.bitwiseAND(0xFFFFFFFF).cast(schemas.INT)


def _any_true(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return when(_any_true(conditions.values()), names)
