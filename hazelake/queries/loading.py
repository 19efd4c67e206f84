"""Load pending silver measurements into the star schema and verify restarts and idempotency."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, lit, pmod

from hazelake.analytics import audits, feed, locations
from hazelake.config import LOADED, RUN_INTERVAL
from hazelake.functions.arithmetic import exact_sum
from hazelake.functions.times import window_index
from hazelake.operators import dimensions, facts
from hazelake.operators.id_sets import id_bitmap, id_block
from hazelake.plans import compaction, load
from hazelake.plans.ingest import log_outcomes
from hazelake.plans.rollup import DailyRollup
from hazelake.queries.rehearsal import (
    FIRST_OPEN_DAY,
    read_added_facts,
    create_empty_lake,
    split_at_time_midpoint,
    create_working_copy,
)
from hazelake.schemas import AMOUNT_SUM
from hazelake.session import run_concurrently, get_shuffle_partitions
from hazelake.sources.lake import WAREHOUSE_TABLES, Lake, open_fact_table
from hazelake.sources.scratch import Scratch, checkpoint, new_scratch_path
from hazelake.sources.snapshot import Snapshot
from hazelake.sources.table import Table


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty warehouse, import the history and rerun setup. Return row counts per table.

    Also registers each table as a SQL view named ``warehouse_<name>``.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(snapshot)
    lake.set_up()
    initial_counts = checkpoint(_count_table_rows(lake, "n_rows_fresh"))
    lake.import_tables(
        snapshot, [name for name in WAREHOUSE_TABLES if name != "dim_pollutant"]
    )
    lake.set_up()
    lake.register_views(prefix="warehouse_")
    return initial_counts.join(_count_table_rows(lake, "n_rows_final"), "table_name")


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the counts for each loaded run.

    The counts cover inserted facts, ignored facts and new dimension members.
    """
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)
    outcomes = load.load_star(lake, silver)
    log_outcomes(outcomes)
    return outcomes.filter(col("status") == LOADED).drop("status", "problem")


def gold_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the dimensions and earlier facts, retry and return the added facts."""
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)
    with Scratch(spark) as scratch:
        loadable, _ = load.screen_runs(lake, silver, scratch)
        load.load_dimensions(lake, loadable, scratch)
        first_half, _ = split_at_time_midpoint(loadable, "as_of")
        new_df = facts.select_new_measurements(first_half, lake.fact_measurement.read())
        load.append_facts(lake, scratch.stage(new_df))
    load.load_star(lake, silver)
    return read_added_facts(lake)


def idempotence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the fact table before a load, after it, and after reloading the same rows."""
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)

    def compute_fingerprint(stage: str, facts_df: DataFrame) -> DataFrame:
        return audits.fact_fingerprint(facts_df).select(lit(stage).alias("stage"), "*")

    # A DataFrame's file listing is fixed at read time, so later loads do not affect it.
    steps = [partial(compute_fingerprint, "before", lake.fact_measurement.read())]
    for stage in ("loaded", "replayed"):
        load.load_star(lake, silver)
        steps.append(partial(compute_fingerprint, stage, lake.fact_measurement.read()))
    return reduce(DataFrame.union, run_concurrently(spark, *steps))


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new local dates to the date dimension and return it with an ``is_new`` flag."""
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)
    return _extend_dimension(lake.dim_date, dimensions.new_dates, silver, "date")


def dim_sensor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sensors to the sensor dimension and return it with an ``is_new`` flag."""
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)
    return _extend_dimension(
        lake.dim_sensor, dimensions.new_sensors, silver, "sensor_id"
    )


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new locations to the location dimension and return it with an ``is_new`` flag."""
    lake, silver = _prepare_lake_and_backlog(spark, data_dir)
    return _extend_dimension(
        lake.dim_location, dimensions.new_locations, silver, "location_id"
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load: return each measurement's dimension keys and whether it is loaded yet."""
    snapshot = Snapshot(spark, data_dir)
    return facts.preview_load(snapshot.read("silver_measurements"), snapshot.star())


def location_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose latest position or indoor flag differs from the dimension table."""
    snapshot = Snapshot(spark, data_dir)
    return locations.drift(
        snapshot.read("silver_measurements"), snapshot.read("dim_location")
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's history of positions and indoor flags, with validity periods."""
    return locations.history(Snapshot(spark, data_dir).read("silver_measurements"))


def cross_run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements duplicated across runs, including revisions that a load ignores."""
    return feed.cross_run_repeats(Snapshot(spark, data_dir).read("silver_measurements"))


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending load into the daily summary and return it with each row's change type."""
    snapshot = Snapshot(spark, data_dir)
    star = snapshot.star()
    rollup = DailyRollup(spark, new_scratch_path(spark, "rollup"))
    rollup.add_facts(star)
    rollup.merge(snapshot.read("silver_measurements"), star, load_number=1)
    return rollup.changes(load_number=1)


def fact_compaction(
    spark: SparkSession, data_dir: str, first_open_day: int = FIRST_OPEN_DAY
) -> DataFrame:
    """Compact the closed partitions of a fragmented fact table, with a restart halfway through.

    Returns one row per day with its closed flag, fact statistics and file counts before and after.
    """
    table = _write_fragmented_facts(Snapshot(spark, data_dir).read("fact_measurement"))
    before = compaction.count_files_per_day(table).selectExpr(
        "date_key", "n_files AS files_before"
    )
    before = checkpoint(before)
    if plan := compaction.plan_compaction(table, first_open_day):
        first_half = dict(sorted(plan.items())[: (len(plan) + 1) // 2])
        compaction.compact_partitions(
            table, compaction.stage_for_compaction(table, plan), first_half
        )

    table = open_fact_table(spark, table.path)
    compaction.compact_facts(table, first_open_day)
    blocks = table.read().groupBy("date_key", id_block("measurement_id"))
    per_block = blocks.agg(
        bit_count(id_bitmap("measurement_id")).alias("n_ids"),
        exact_sum(col("value_ug_m3")).alias("value_sum"),
    )
    stats = per_block.groupBy("date_key").agg(
        F.sum("n_ids").alias("n_ids"),
        F.sum("value_sum").cast(AMOUNT_SUM).alias("value_sum"),
    )
    per_day = (
        compaction.count_files_per_day(table)
        .join(stats, "date_key")
        .join(before, "date_key")
    )
    return per_day.select(
        "date_key",
        (col("date_key") < first_open_day).alias("closed"),
        "n_facts",
        "n_ids",
        "value_sum",
        "files_before",
        col("n_files").alias("files_after"),
    )


def _write_fragmented_facts(facts_df: DataFrame) -> Table:
    """Write a working copy with one file per day and 15-minute window, as ingestion would."""
    spark = facts_df.sparkSession
    table = open_fact_table(
        spark, f"{new_scratch_path(spark, 'compaction')}/fact_measurement"
    )
    # A local day has up to 100 15-minute windows, and each must go to a different task.
    num_tasks = max(get_shuffle_partitions(spark), 100)
    task_id = pmod(window_index(col("ts_utc"), RUN_INTERVAL), lit(num_tasks)).cast(
        "int"
    )
    table.append(facts_df.repartitionById(num_tasks, task_id), rebalance=False)
    return table


def _prepare_lake_and_backlog(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return create_working_copy(snapshot), snapshot.read("silver_measurements")


def _count_table_rows(lake: Lake, column: str) -> DataFrame:
    counts = [
        lake.read(name).agg(lit(name).alias("table_name"), count("*").alias(column))
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.union, counts)


def _extend_dimension(
    dimension: Table,
    find_new_members: load.NewMembers,
    silver: DataFrame,
    natural_key: str,
) -> DataFrame:
    existing = dimension.read().withColumn("is_new", lit(False))
    dimension.append(find_new_members(silver, existing))
    members = existing.unionByName(dimension.read_own().withColumn("is_new", lit(True)))
    return members.select(
        natural_key, *(name for name in members.columns if name != natural_key)
    )
