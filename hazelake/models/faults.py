"""Predict the probability that each sensor fails or drifts in the next few days.

The model learns which symptoms from the past week, many of them weak signals, precede a fault.
Labels come from fault reports submitted by sensor hosts. If no reports are provided, labels are
derived from the history using :func:`is_faulty_by_rule`.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    lead,
    lit,
    log1p,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from hazelake.analytics import sensors
from hazelake.config import DAY, LOCAL_TIMEZONE, PM25
from hazelake.functions.arithmetic import log_level
from hazelake.functions.times import local_time, seconds_between
from hazelake.models.training import fit_binary_classifier, predict_probability
from hazelake.operators import rules
from hazelake.schemas import DATE
from hazelake.sources.scratch import checkpoint
from hazelake.star import Star

SYMPTOMS = (
    "silent",
    "shortfall",
    "overdue",
    "frozen",
    "deviation",
    "reject_share",
    "scatter",
)
WEEKLY_SYMPTOMS = (*(f"{symptom}_week" for symptom in SYMPTOMS), "drift_week")
FEATURES = (*SYMPTOMS, *WEEKLY_SYMPTOMS)

HORIZON_DAYS = 3

_SENSOR_DAY_KEY = ["sensor_id", "local_date"]
_FAULTY_DEVIATION = math.log(2)
_FAULTY_REJECT_SHARE = 0.5
_MIN_SENSORS_IN_ZONE = 3
# Below this expected count (e.g. early in the day), a sensor may send no measurements by chance.
_MIN_EXPECTED_DELIVERIES = 6


def compute_daily_symptoms(
    star: Star, quarantine_df: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute symptoms per sensor and local date, from its first date to the network's last.

    ``shortfall`` is the fraction of expected measurements that are missing, ``silent`` is 1 if none
    arrived, and ``overdue`` increases with the number missed since the sensor's last fact.
    ``frozen`` is 1 if the day overlaps a stuck-value period. ``offset`` is the difference from the
    zone median, ``deviation`` is its magnitude, and ``scatter`` is the standard deviation of PM2.5,
    all three on the log scale.
    """
    log_stddev = stddev_pop(
        when(col("pollutant_code") == PM25, log_level(col("value_ug_m3")))
    )
    daily_stats = star.facts().groupBy("sensor_key", "date_key")
    daily_stats = daily_stats.agg(
        count("*").alias("n_loaded"),
        F.max("ts_utc").alias("last_seen"),
        log_stddev.alias("scatter"),
    )
    loaded_df = star.with_sensor_ids(star.with_dates(daily_stats))
    activity_df = checkpoint(
        loaded_df.join(
            _aggregate_device_rejects(quarantine_df, timezone), _SENSOR_DAY_KEY, "full"
        )
    )
    sensor_days_df = (
        _build_date_spine(activity_df)
        .join(activity_df, _SENSOR_DAY_KEY, "left")
        .join(_find_frozen_days(star, timezone), _SENSOR_DAY_KEY, "left")
        .join(_compute_deviations(star), _SENSOR_DAY_KEY, "left")
        .fillna(0, ["n_loaded", "n_rejected"])
        .withColumns(_activity_features())
    )
    return sensor_days_df.select(*_SENSOR_DAY_KEY, *SYMPTOMS, "offset").fillna(
        0, SYMPTOMS
    )


def is_faulty_by_rule() -> Column:
    """Flag sensor-days that are silent, frozen, off by over a factor of two, or mostly rejected."""
    return (
        (col("silent") + col("frozen") > 0)
        | (col("deviation") > _FAULTY_DEVIATION)
        | (col("reject_share") > _FAULTY_REJECT_SHARE)
    )


def build_daily_features(
    symptoms_df: DataFrame,
    reports_df: DataFrame | None = None,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Add rolling 7-day symptom means, the offset's drift per day, and the ``fails_soon`` label.

    The label is true if any of the next ``HORIZON_DAYS`` days is faulty, and null on the last day.
    Reports with no sensor ID, no start time, or an end time before the start time are ignored.
    """
    if reports_df is None:
        labelled_df = symptoms_df.withColumn("faulty", is_faulty_by_rule())
    else:
        labelled_df = _with_fault_labels(symptoms_df, reports_df, timezone)
    sensor_window = Window.partitionBy("sensor_id").orderBy("day_number")
    week_window = sensor_window.rangeBetween(-6, 0)
    horizon_window = sensor_window.rangeBetween(1, HORIZON_DAYS)
    columns = {
        f"{symptom}_week": avg(symptom).over(week_window) for symptom in SYMPTOMS
    }
    slope = regr_slope("offset", "day_number").over(week_window)
    columns["drift_week"] = coalesce(F.abs(slope), lit(0.0))
    columns["fails_soon"] = F.max("faulty").over(horizon_window)
    columns["is_latest"] = lead("local_date").over(sensor_window).isNull()
    with_day_number_df = labelled_df.withColumn("day_number", unix_date("local_date"))
    return with_day_number_df.withColumns(columns).drop("day_number", "faulty")


def train(features: DataFrame, model_path: str) -> None:
    """Fit on the labelled rows and save the model."""
    fit_binary_classifier(
        features.dropna(subset=["fails_soon"]), FEATURES, "fails_soon"
    ).save(model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``fault_score`` (0 to 1) and the weekly symptoms that explain it."""
    scored_df = predict_probability(features, model_path, "fault_score")
    return scored_df.select(*_SENSOR_DAY_KEY, "fault_score", *WEEKLY_SYMPTOMS)


def score_sensors(
    star: Star,
    quarantine_df: DataFrame,
    model_path: str,
    reports_df: DataFrame | None = None,
) -> DataFrame:
    """Train on the full history and return each sensor's latest score and weekly symptoms."""
    features = checkpoint(
        build_daily_features(compute_daily_symptoms(star, quarantine_df), reports_df)
    )
    train(features, model_path)
    return predict(features.filter("is_latest"), model_path)


def _build_date_spine(activity_df: DataFrame) -> DataFrame:
    """Return a row per sensor and active network date since its first, with network-wide stats."""
    network_df = activity_df.groupBy("local_date").agg(
        F.sum("n_loaded").alias("network_loaded"),
        F.max("last_seen").alias("network_seen"),
    )
    last_day = activity_df.agg(F.max("local_date")).scalar()
    first_days_df = activity_df.groupBy("sensor_id").agg(
        F.min("local_date").alias("first_day")
    )
    dates = explode(sequence("first_day", "last_day")).alias("local_date")
    spine_df = first_days_df.withColumn("last_day", last_day).select("sensor_id", dates)
    return spine_df.join(broadcast(network_df), "local_date")


def _activity_features() -> dict[str, Column]:
    """Build features that compare a sensor's volume with its historical share of network volume.

    Using the share prevents a network-wide outage from being treated as a sensor fault.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("local_date")
    history_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    n_sent = col("n_loaded") + col("n_rejected")
    n_network = col("network_loaded")
    n_network_while_active = F.sum(when(n_sent > 0, n_network)).over(history_window)
    n_expected = n_network * try_divide(
        F.sum(n_sent).over(history_window), n_network_while_active
    )
    idle_seconds = seconds_between(
        F.max("last_seen").over(sensor_window), col("network_seen")
    )
    n_missed = (
        avg(when(n_sent > 0, n_sent)).over(history_window)
        * idle_seconds
        / DAY.total_seconds()
    )
    return {
        "silent": ((n_sent == 0) & (n_expected >= _MIN_EXPECTED_DELIVERIES)).cast(
            "double"
        ),
        "shortfall": greatest(
            (n_expected - n_sent) / (n_expected + _MIN_EXPECTED_DELIVERIES), lit(0.0)
        ),
        "overdue": log1p(n_missed / _MIN_EXPECTED_DELIVERIES),
        "reject_share": try_divide("n_rejected", n_sent),
    }


def _with_fault_labels(
    symptoms_df: DataFrame, reports_df: DataFrame, timezone: str
) -> DataFrame:
    """Add ``faulty``, which is true if the day overlaps a reported fault."""
    start_date, end_date = (
        local_time(col(c), timezone).cast(DATE) for c in ("started_at", "ended_at")
    )
    valid_reports_df = reports_df.filter("coalesce(ended_at, started_at) >= started_at")
    period = struct(
        start_date.alias("first"), coalesce(end_date, lit(date.max)).alias("last")
    )
    # Deduplicating at date granularity keeps each sensor's array small despite repeated reports.
    periods_df = valid_reports_df.groupBy("sensor_id").agg(
        collect_set(period).alias("periods")
    )
    in_fault_period = exists(
        "periods", lambda p: col("local_date").between(p.first, p.last)
    )
    joined_df = symptoms_df.join(periods_df, "sensor_id", "left")
    return joined_df.withColumn("faulty", in_fault_period.eqNullSafe(True)).drop(
        "periods"
    )


def _aggregate_device_rejects(quarantine_df: DataFrame, timezone: str) -> DataFrame:
    """Count the rejected rows attributable to the device, per sensor and local date.

    Stale rows, duplicates and rows that only exceed a configured upper limit are excluded, as they
    do not indicate a device fault.
    """
    is_device_error = (
        rules.value_error_code().isNotNull()
        | rules.position_error_code().isNotNull()
        | rules.is_rejected_by("completeness")
        | rules.is_rejected_by("consistency")
    )
    return (
        quarantine_df.filter(is_device_error & col("sensor_id").isNotNull())
        .groupBy(
            "sensor_id",
            local_time(col("as_of"), timezone).cast(DATE).alias("local_date"),
        )
        .agg(count("*").alias("n_rejected"))
    )


def _find_frozen_days(star: Star, timezone: str) -> DataFrame:
    start_date, end_date = (
        local_time(col(c), timezone).cast(DATE) for c in ("started_at", "ended_at")
    )
    dates = explode(sequence(start_date, end_date)).alias("local_date")
    frozen_df = sensors.stuck_stretches(star).select(
        "sensor_id", dates, lit(1.0).alias("frozen")
    )
    return frozen_df.distinct()


def _compute_deviations(star: Star) -> DataFrame:
    offset = log_level(col("sensor_mean")) - log_level(col("zone_median"))
    comparison_df = sensors.compare_to_zone_median(star).filter(
        col("n_sensors") >= _MIN_SENSORS_IN_ZONE
    )
    return comparison_df.groupBy(_SENSOR_DAY_KEY).agg(
        F.max(F.abs(offset)).alias("deviation"), avg(offset).alias("offset")
    )
