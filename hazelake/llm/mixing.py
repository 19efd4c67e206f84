"""Data mixing with source weights that vary over the course of training.

A source's schedule gives its weight at evenly spaced times from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral determines how many words the
source contributes, and its cumulative integral gives the fraction consumed by each time. Documents
are shuffled deterministically within each source, in the same order every epoch, and each is
positioned at the time when cumulative demand reaches its offset.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hazelake.llm.staging import stage
from hazelake.operators.selection import join_aggregates
from hazelake.session import get_shuffle_partitions


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each ``row`` as a struct with ``size``, ``source_size``, ``target``, ``positions``.

    ``schedules`` maps each ``source`` to at least two non-negative ``weights``. A total of
    ``budget`` times the corpus size is allocated across sources. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. ``positions``
    holds one time in training for each use of the row. Rows are never split, so a source deviates
    from its target by at most half the size of its largest row.

    Null is treated as a regular source. Sources with no schedule or zero weight get a target of 0.
    If a source has several schedules, the greatest is used. Rows with null or zero size are never
    sampled. Duplicate rows and rows with null ids are treated as separate rows. The result is
    independent of partitioning, and empty input returns no rows.
    """
    # Split each source into sort key ranges (stripes) so its running sum is computed in parallel.
    stripe_bits = (
        max(math.ceil(math.log2(get_shuffle_partitions(documents.sparkSession))), 1) + 1
    )
    sort_key = xxhash64(lit(seed), col(id_column))
    rows_df = documents.select(
        struct("*").alias("row"),
        col(source_column).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        sort_key.alias("place"),
        shiftright(sort_key, 64 - stripe_bits).alias("stripe"),
    )
    stripes_df = stage(
        rows_df.groupBy("source", "stripe").agg(F.sum("size").alias("size"))
    )
    targets_df = _compute_source_targets(stripes_df, schedules, budget, max_epochs)
    stripe_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source").orderBy("stripe")
    )
    stripes_df = stripes_df.select("source", "stripe", stripe_offset.alias("ahead"))
    stripes_df = stage(join_aggregates(stripes_df, targets_df, ["source"]))

    # The join and the running sum share one shuffle.
    join_key = struct("source", "stripe").alias("key")
    joined_df = rows_df.select(join_key, "row", "size", "place").join(
        stripes_df.select(
            join_key, "ahead", "source_size", "target", "weights", "areas"
        ),
        "key",
    )
    offset = col("ahead") + _exclusive_running_sum(
        "size", Window.partitionBy("key").orderBy("place", "size")
    )
    joined_df = joined_df.withColumn("middle", offset + col("size") / 2)
    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        within_target, lambda midpoint: _inverse_cdf(midpoint / col("target"))
    )
    return joined_df.select(
        "row", "size", "source_size", "target", positions.alias("positions")
    )


def expand_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per use, with the original columns, sorted by position."""
    exploded_df = plan.select("row", explode("positions").alias("position"))
    return exploded_df.orderBy("position").select("row.*")


def _compute_source_targets(
    stripes_df: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size. The unpartitioned windows see only one row per source."""
    sizes_df = stripes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedules = schedules.groupBy("source").agg(F.max("weights").alias("weights"))
    weights = col("weights").cast("array<double>")
    is_valid = (F.size(weights) >= 2) & forall(weights, lambda weight: weight >= 0)
    validation_error = raise_error(
        "a schedule needs two or more weights, none null or negative"
    )
    schedules = schedules.withColumn(
        "weights", when(is_valid, weights).otherwise(validation_error)
    )
    sources_df = join_aggregates(
        sizes_df,
        schedules.withColumn("areas", _cumulative_integral()),
        ["source"],
        "left",
    )

    weight = coalesce(element_at("areas", -1) / (F.size("weights") - 1), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    # Water-filling: sources hit their caps in this order. Each row's level is the budget per unit
    # of weight if exactly the preceding sources are capped; the true level is the maximum of these.
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(
        budget
    ) - _exclusive_running_sum(cap, cap_window)
    remaining_weight = F.sum(weight).over(full_window) - _exclusive_running_sum(
        weight, cap_window
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    )
    target = least(cap, weight * F.max("level").over(full_window))
    return levels_df.withColumn("target", target).drop("level")


def _cumulative_integral() -> Column:
    """Return the schedule's cumulative trapezoidal integral at each point, with unit spacing."""
    weights = col("weights")

    def append_area(areas: Column, step: Column) -> Column:
        return concat(
            areas, array(areas[step] + (weights[step] + weights[step + 1]) / 2)
        )

    return aggregate(
        sequence(lit(0), F.size(weights) - 2), array(lit(0.0)), append_area
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Invert the cumulative integral to find when a source reaches ``fraction`` of its target."""
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    n_steps = F.size(weights) - 1
    step = least(F.size(F.filter(areas, lambda area: area <= target_area)), n_steps) - 1
    residual = target_area - areas[step]
    start = weights[step]
    slope = weights[step + 1] - weights[step]
    # Solve start * x + slope * x ** 2 / 2 = residual, in a form that also handles zero slope.
    root = try_divide(
        2 * residual, start + sqrt(F.abs(start * start + 2 * slope * residual))
    )
    return (step + coalesce(root, lit(0.0))) / n_steps


def _exclusive_running_sum(column: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))
