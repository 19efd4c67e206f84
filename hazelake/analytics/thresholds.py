"""Sensitivity analysis: preview how alternative quality thresholds would affect pending runs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from hazelake.config import DEFAULT_THRESHOLDS, Thresholds
from hazelake.functions.arithmetic import pass_rate
from hazelake.operators import rules

_MINUTE = timedelta(minutes=1)

# The defaults, plus variants that loosen or tighten one threshold at a time.
CANDIDATE_THRESHOLDS = (
    DEFAULT_THRESHOLDS,
    *(
        replace(DEFAULT_THRESHOLDS, max_value=max_value)
        for max_value in (2000, 500, 100, 25)
    ),
    *(
        replace(DEFAULT_THRESHOLDS, max_age=age * _MINUTE)
        for age in (1440, 120, 30, 15, 5)
    ),
    *(replace(DEFAULT_THRESHOLDS, min_pass_rate=rate) for rate in (25, 75, 90)),
)


def analyze_sensitivity(
    measurements: DataFrame,
    runs: DataFrame,
    candidates: Sequence[Thresholds] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the passing runs and the measurement outcomes for each candidate set of thresholds.

    A measurement is admitted (loaded), withheld (valid, but its run fails the quality gate) or rejected.
    Validation runs only once, with the loosest thresholds: stricter ones can only reject more rows,
    and each row can be checked against them independently.
    """
    candidates = list(dict.fromkeys(candidates))
    loosest = Thresholds(
        max_value=max(candidate.max_value for candidate in candidates),
        max_age=max(candidate.max_age for candidate in candidates),
        future_tolerance=max(candidate.future_tolerance for candidate in candidates),
    )
    valid_counts = array(
        *(count_if(_is_valid_under(candidate)) for candidate in candidates)
    )
    counts = (
        rules.validate(measurements, runs, loosest)
        .groupBy("run_id")
        .agg(count("*").alias("n_total"), valid_counts.alias("valid_counts"))
    )
    run_counts = (
        runs.join(counts, "run_id", "left")
        .select(
            "*",
            posexplode(array(*map(_thresholds_to_struct, candidates))).alias(
                "number", "limits"
            ),
        )
        .select("limits", "n_total", get("valid_counts", "number").alias("n_valid"))
        .fillna(0)
    )
    n_total = col("n_total")
    n_valid = col("n_valid")
    passed = pass_rate(n_valid, n_total) >= col("limits.min_pass_rate")
    metrics = {
        "n_runs": count("*"),
        "n_runs_passed": count_if(passed),
        "n_admitted": F.sum(when(passed, n_valid).otherwise(0)),
        "n_withheld": F.sum(when(passed, 0).otherwise(n_valid)),
        "n_rejected": F.sum(n_total - n_valid),
    }
    totals = run_counts.groupBy("limits").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return totals.select("limits.*", *metrics)


def _is_valid_under(thresholds: Thresholds) -> Column:
    within_limits = (
        rules.is_plausible_value(thresholds)
        & rules.time_error_code(thresholds).isNull()
    )
    return col("is_valid") & within_limits


def _thresholds_to_struct(thresholds: Thresholds) -> Column:
    limits = {
        "max_value": thresholds.max_value,
        "max_age_minutes": thresholds.max_age / _MINUTE,
        "future_tolerance_minutes": thresholds.future_tolerance / _MINUTE,
        "min_pass_rate": thresholds.min_pass_rate,
    }
    return struct(*(lit(float(limit)).alias(name) for name, limit in limits.items()))
