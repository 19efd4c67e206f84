"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum

from hazelake.operators.selection import join_aggregates

# Number of bins per factor of e. Values up to a trillion span at most 14,000 bins.
_BINS_PER_LOG_UNIT = 256


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``n_values``, ``value_sum`` and ``median`` per key. Values must not be null.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead uses a
    coarse histogram to find each group's one or two median bins, and ranks only their values.
    """
    value, count = col(value_column), col("count")
    log_bin = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    frequencies = df.groupBy(*key, value_column).count().withColumn("bin", log_bin)

    # Each bin or value covers the ranks from ``before + 1`` to ``before + count``.
    contains_median = col("n_values").between(
        2 * col("before"), 2 * (col("before") + count)
    )

    key_window = Window.partitionBy(*key)
    median_bins = (
        frequencies.groupBy(*key, "bin")
        .agg(F.sum(count).alias("count"), F.sum(value * count).alias("value_sum"))
        .withColumns(
            {
                "n_values": F.sum(count).over(key_window),
                "value_sum": F.sum("value_sum").over(key_window),
                "before": F.sum(count).over(key_window.orderBy("bin")) - count,
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    bin_window = Window.partitionBy(*key, "bin").orderBy(value_column)
    return (
        join_aggregates(frequencies, median_bins, [*key, "bin"])
        .withColumn("before", col("before") + F.sum(count).over(bin_window) - count)
        .filter(contains_median)
        .groupBy(*key)
        .agg(
            F.max("n_values").alias("n_values"),
            F.max("value_sum").alias("value_sum"),
            ((F.min(value) + F.max(value)) / 2).cast("double").alias("median"),
        )
    )
