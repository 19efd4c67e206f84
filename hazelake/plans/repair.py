"""Repair jobs for stored tables. They write to a new folder, lose no rows and keep the input.

Rerun an interrupted repair with the same folder. A completed repair is never overwritten.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from hazelake import schemas
from hazelake.analytics.audits import CONSTRAINTS, find_orphan_keys
from hazelake.config import DEFAULT_THRESHOLDS, Thresholds
from hazelake.operators import rules
from hazelake.operators.id_sets import (
    id_block,
    find_existing_ids,
    count_duplicates_per_block,
)
from hazelake.operators.selection import first_per_key, join_aggregates
from hazelake.session import run_concurrently
from hazelake.sources import folders
from hazelake.sources.lake import open_fact_table
from hazelake.sources.scratch import Scratch
from hazelake.sources.table import Table
from hazelake.star import Star

_REMOVED_FACT_SCHEMA = schemas.struct(schemas.FACT_MEASUREMENT, reason=schemas.STRING)
_BEGUN, _FINISHED = "_BEGUN", "_FINISHED"


class RepairResult(NamedTuple):
    """The repaired fact table and the removed rows with their ``reason``."""

    kept: DataFrame
    removed: DataFrame


class ReleaseResult(NamedTuple):
    """The released measurements in the silver schema and the rows that remain quarantined."""

    released: DataFrame
    remaining: DataFrame


def repair_facts(star: Star, quality_log: DataFrame, folder: str) -> RepairResult:
    """Rewrite the fact table to satisfy its primary and foreign key constraints.

    A fact whose foreign key is missing from its dimension is removed as an ``orphan``. The other
    facts are deduplicated by id: the row whose run was logged first is kept, and the rest are
    removed as ``duplicate``. Only candidate violations are shuffled; all other facts are copied
    straight to the new table.
    """
    repaired = open_fact_table(star.spark, f"{folder}/fact_measurement")
    removed = Table(
        star.spark, f"{folder}/removed_facts", _REMOVED_FACT_SCHEMA, "date_key"
    )
    with _guard_output_tables(repaired, removed), Scratch(
        star.spark
    ) as scratch, folders.even_scans(star.spark):
        flagged = _flag_key_violations(star, scratch)
        is_candidate = col("is_orphan") | col("may_repeat")
        # Only row_id distinguishes exact duplicates. Staging keeps it stable across task retries.
        candidates = flagged.filter(is_candidate).withColumn(
            "row_id", monotonically_increasing_id()
        )
        classified = scratch.stage(
            _with_removal_reason(scratch.stage(candidates), quality_log)
        )
        retained = classified.filter(col("reason").isNull()).select(flagged.columns)
        run_concurrently(
            star.spark,
            lambda: _fill(
                repaired, flagged.filter(~is_candidate).unionByName(retained)
            ),
            lambda: _fill(removed, classified.dropna(subset=["reason"])),
        )
    return RepairResult(repaired.read(), removed.read())


def release_quarantine(
    quarantine: DataFrame,
    fact_measurement: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> ReleaseResult:
    """Release measurements that failed only the accuracy rule and pass it under ``thresholds``.

    Released rows are deduplicated by id, and ids already in the fact table are skipped.
    """
    spark = quarantine.sparkSession
    released = Table(spark, f"{folder}/released", schemas.MEASUREMENT, "run_date")
    remaining = Table(
        spark, f"{folder}/quarantine", schemas.QUARANTINED_MEASUREMENT, "run_date"
    )
    valid_df = quarantine.filter(
        (col("reject_reasons") == "accuracy")
        & col("measurement_id").isNotNull()
        & rules.is_plausible_value(thresholds)
        & rules.position_error_code().isNull()
    )
    existing_ids = find_existing_ids(valid_df, fact_measurement, "measurement_id")
    deduplicated = first_per_key(valid_df, ["measurement_id"])
    with _guard_output_tables(released, remaining):
        _fill(released, deduplicated.join(existing_ids, "measurement_id", "left_anti"))
        _fill(
            remaining,
            quarantine.join(released.read(), list(rules.ROW_KEY), "left_anti"),
        )
    return ReleaseResult(released.read(), remaining.read())


@contextmanager
def _guard_output_tables(*tables: Table) -> Iterator[None]:
    """Raise unless each output table is new or was left by an interrupted repair."""
    spark = tables[0].spark
    first_path = tables[0].path
    finished = folders.exists(spark, f"{first_path}/{_FINISHED}")
    for table in tables:
        if table.exists() and (
            finished or not folders.exists(spark, f"{table.path}/{_BEGUN}")
        ):
            raise FileExistsError(f"{table.path} exists already; choose a new folder")
    for table in tables:
        folders.mark(spark, table.path, _BEGUN)
    yield
    folders.mark(spark, first_path, _FINISHED)


def _fill(table: Table, rows: DataFrame) -> None:
    table.replace_partitions(rows.select(table.schema.names))


def _flag_key_violations(star: Star, scratch: Scratch) -> DataFrame:
    """Add ``is_orphan`` and ``may_repeat`` by joining facts to the small sets of violating keys."""
    facts = star.fact_measurement
    foreign_keys = CONSTRAINTS["fact_measurement"].foreign_keys
    violations = {
        key: find_orphan_keys(facts, star.read(dimension), key)
        for key, dimension in foreign_keys.items()
    }
    violations["id_block"] = count_duplicates_per_block(facts, ["measurement_id"])
    steps = [
        partial(scratch.stage, keys_df.select(key))
        for key, keys_df in violations.items()
    ]
    flagged = facts.select("*", id_block("measurement_id"))
    for key, keys_df in zip(violations, run_concurrently(star.spark, *steps)):
        flagged = flagged.join(keys_df.withColumn(f"bad_{key}", lit(True)), key, "left")
    return flagged.select(
        *schemas.FACT_MEASUREMENT.names,
        reduce(or_, (col(f"bad_{key}").isNotNull() for key in foreign_keys)).alias(
            "is_orphan"
        ),
        col("bad_id_block").isNotNull().alias("may_repeat"),
    )


def _with_removal_reason(candidates: DataFrame, quality_log: DataFrame) -> DataFrame:
    first_logged = quality_log.groupBy("run_id").agg(
        F.min("created_at").alias("logged_at")
    )
    load_order = _nulls_last_sort_key(
        "logged_at", *schemas.FACT_MEASUREMENT.names, "row_id"
    )
    retained_ids = (
        join_aggregates(
            candidates.filter("NOT is_orphan"), first_logged, ["run_id"], "left"
        )
        .groupBy("measurement_id")
        .agg(min_by("row_id", load_order).alias("row_id"))
        .select("row_id", lit(True).alias("survives"))
    )
    reason = when(col("is_orphan"), "orphan").when(
        col("survives").isNull(), "duplicate"
    )
    return candidates.join(retained_ids, "row_id", "left").withColumn("reason", reason)


def _nulls_last_sort_key(*columns: str) -> Column:
    return struct(
        *(field for name in columns for field in (col(name).isNull(), col(name)))
    )
