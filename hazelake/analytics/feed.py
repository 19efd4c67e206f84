"""Data profiling for the source feed, including records that ingestion drops, rejects or ignores."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    struct,
    translate,
    trim,
    when,
)

from hazelake.config import POLLUTANT_CODES
from hazelake.functions.parsing import is_blank
from hazelake.operators.normalize import explode_entries, flatten_readings
from hazelake.operators.selection import DELIVERY_ORDER


def value_profile(readings: DataFrame) -> DataFrame:
    """Return counts and value ranges per ``value_type``, spelt exactly as in the feed."""
    is_missing = is_blank(col("raw_value"))
    value = col("value")
    is_finite = F.abs(value) < float("inf")
    value_type = coalesce("value_type", lit(""))
    return (
        explode_entries(flatten_readings(readings))
        .groupBy(
            value_type.alias("value_type"),
            value_type.isin(*POLLUTANT_CODES).alias("is_kept"),
        )
        .agg(
            count("*").alias("n_entries"),
            count_distinct("sensor_id").alias("n_sensors"),
            count_if(is_missing).alias("n_missing"),
            count_if(~is_missing & value.isNull()).alias("n_unparsable"),
            count_if(~is_finite).alias("n_not_finite"),
            F.min(when(is_finite, value)).alias("min_value"),
            F.max(when(is_finite, value)).alias("max_value"),
        )
    )


def cross_run_repeats(silver: DataFrame) -> DataFrame:
    """Return measurements duplicated across runs. ``revised`` flags those whose value changed."""
    delivery = struct(*DELIVERY_ORDER, "value")
    return (
        silver.groupBy("measurement_id")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            F.min(delivery).run_id.alias("first_run_id"),
            F.min(delivery).value.alias("first_value"),
            F.max(delivery).run_id.alias("last_run_id"),
            F.max(delivery).value.alias("last_value"),
            (F.min("value") != F.max("value")).alias("revised"),
        )
        .filter("n_runs > 1")
    )


def quarantine_breakdown(quarantine: DataFrame) -> DataFrame:
    """Count rejected measurements per run date, sensor model and failed rule."""
    normalized_model = translate(trim("sensor_model"), ascii_lowercase, ascii_uppercase)
    model = when(is_blank(normalized_model), "UNKNOWN").otherwise(normalized_model)
    failed_rules = array_remove(array_distinct(split("reject_reasons", ",")), "")
    return (
        quarantine.withColumns({"model": model, "rules": failed_rules})
        .withColumn("rule", explode("rules"))
        .groupBy("run_date", "model", "rule")
        .agg(
            count("*").alias("n_rows"),
            count_if(array_size("rules") == 1).alias("n_only_reason"),
            count_distinct("sensor_id").alias("n_sensors"),
            count_distinct("run_id").alias("n_runs"),
        )
    )
