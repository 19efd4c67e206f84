"""Integrity checks for the unique, not-null and foreign key constraints that files cannot enforce."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.functions.arithmetic import exact_sum
from hazelake.operators.facts import GRAIN
from hazelake.operators.id_sets import (
    find_duplicate_candidates,
    count_duplicates_per_block,
)
from hazelake.session import run_concurrently
from hazelake.sources.scratch import Scratch, checkpoint


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    Attributes:
        unique: Column sets that must be unique. Rows with a null in any of the columns are exempt.
        not_null: Columns that must not contain nulls.
        foreign_keys: Maps each foreign key column to the table it references. The referenced column
            has the same name.
    """

    unique: Sequence[Sequence[str]]
    not_null: Sequence[str]
    foreign_keys: dict[str, str] = field(default_factory=dict)


def _columns_except(schema: StructType, excluded_col: str) -> list[str]:
    return [name for name in schema.names if name != excluded_col]


CONSTRAINTS = {
    "fact_measurement": Constraints(
        unique=[["measurement_id"]],
        not_null=_columns_except(schemas.FACT_MEASUREMENT, "run_id"),
        foreign_keys={
            "date_key": "dim_date",
            "sensor_key": "dim_sensor",
            "location_key": "dim_location",
            "pollutant_key": "dim_pollutant",
        },
    ),
    "dim_date": Constraints(unique=[["date_key"]], not_null=schemas.DIM_DATE.names),
    "dim_sensor": Constraints(
        unique=[["sensor_key"], ["sensor_id"]], not_null=["sensor_key", "sensor_id"]
    ),
    "dim_location": Constraints(
        unique=[["location_key"], ["location_id"]],
        not_null=["location_key", "location_id"],
    ),
    "dim_pollutant": Constraints(
        unique=[["pollutant_key"], ["pollutant_code"]],
        not_null=_columns_except(schemas.DIM_POLLUTANT, "who_24h_limit"),
    ),
    "ingestion_log": Constraints(
        unique=[["run_id"]], not_null=["run_id", "job_id", "executed_at", "status"]
    ),
    "quality_log": Constraints(
        unique=[["run_id", "rule"]],
        not_null=_columns_except(schemas.QUALITY_LOG, "details"),
    ),
}


def count_constraint_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per declared constraint with its number of violating rows (0 if it holds).

    Args:
        read_table: Function that reads a table by name, such as ``Lake.read`` or ``Snapshot.read``.
    """
    tables = {table_name: read_table(table_name) for table_name in CONSTRAINTS}
    violation_dfs = [
        counts_df.select(
            lit(table_name).alias("table_name"), lit(kind).alias("kind"), "*"
        ).unpivot(["table_name", "kind"], None, "column_name", "n_violations")
        for table_name in CONSTRAINTS
        for kind, counts_df in _violation_counts(table_name, tables)
    ]
    return reduce(DataFrame.union, violation_dfs)


def find_orphan_keys(df: DataFrame, dim_df: DataFrame, key_col: str) -> DataFrame:
    """Return the non-null ``key_col`` values missing from the dimension, with their row ``count``."""
    return (
        df.dropna(subset=[key_col])
        .groupBy(key_col)
        .count()
        .join(dim_df, key_col, "left_anti")
    )


def duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return duplicated measurement ids. ``n_values`` above 1 indicates conflicting values."""
    return _find_duplicates(facts, ["measurement_id"], "value_ug_m3", "n_values")


def duplicate_grains(facts: DataFrame) -> DataFrame:
    """Return duplicated (sensor, timestamp, pollutant) keys with their distinct id counts."""
    return _find_duplicates(facts, GRAIN, "measurement_id", "n_ids")


def fact_fingerprint(facts: DataFrame) -> DataFrame:
    """Return one row of control totals that must not change when a load is replayed."""
    duplicate_ids_df, duplicate_grains_df = run_concurrently(
        facts.sparkSession,
        lambda: duplicate_ids(facts),
        lambda: duplicate_grains(facts),
    )
    value_sum = coalesce(exact_sum(col("value_ug_m3")), lit(0))
    return facts.agg(
        count("*").alias("n_facts"),
        duplicate_ids_df.groupBy().count().scalar().alias("n_duplicate_ids"),
        duplicate_grains_df.groupBy().count().scalar().alias("n_duplicate_grains"),
        value_sum.alias("value_sum"),
    )


def _find_duplicates(
    facts: DataFrame, key_cols: Sequence[str], distinct_col: str, count_alias: str
) -> DataFrame:
    count_aggs = [
        count("*").alias("occurrences"),
        count_distinct(distinct_col).alias(count_alias),
    ]
    with Scratch(facts.sparkSession) as scratch:
        candidates_df = find_duplicate_candidates(facts, key_cols, scratch)
        return checkpoint(
            candidates_df.groupBy(*key_cols).agg(*count_aggs).filter("occurrences > 1")
        )


def _count_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return partial counts whose ``n_surplus`` sums to the number of rows beyond one per key."""
    if df.schema[key_cols[-1]].dataType == schemas.LONG:
        return count_duplicates_per_block(df, key_cols)
    return df.groupBy(*key_cols).agg((count("*") - 1).alias("n_surplus"))


def _violation_counts(
    table_name: str, tables: dict[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (constraint kind, single-row counts) pairs. Counts are named after the checked columns."""
    df = tables[table_name]
    constraints = CONSTRAINTS[table_name]
    null_counts = [
        count_if(col(column).isNull()).alias(column) for column in constraints.not_null
    ]
    yield "not_null", df.agg(*null_counts)
    for key_cols in constraints.unique:
        duplicate_count = coalesce(F.sum("n_surplus"), lit(0)).alias(",".join(key_cols))
        yield "unique", _count_duplicate_rows(df.dropna(subset=key_cols), key_cols).agg(
            duplicate_count
        )
    for foreign_key, dim_name in constraints.foreign_keys.items():
        orphan_count = coalesce(F.sum("count"), lit(0)).alias(foreign_key)
        yield "foreign_key", find_orphan_keys(df, tables[dim_name], foreign_key).agg(
            orphan_count
        )
