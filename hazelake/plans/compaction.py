"""Small-file compaction for the fact table.

Every load adds a file to each date partition it touches. Once a day is closed, its partition is
rewritten into as few files as its row count allows. No row is changed, lost or duplicated, even if
the job is interrupted. Each row keeps the name of its original file, which streaming readers use to
skip rows they have already processed.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, map_from_arrays, pmod

from hazelake.sources.redo import Redo
from hazelake.sources.table import FILE, ORIGIN, Table

ROWS_PER_FILE = 1_000_000


def compact_facts(
    facts: Table, first_open_day: int, rows_per_file: int = ROWS_PER_FILE
) -> list[int]:
    """Compact the partitions before ``first_open_day`` and return the rewritten date keys.

    Rerun the job to resume after an interruption. Already compacted partitions are skipped.
    """
    resumed_plan = {}
    if redo := Redo.unpublished(facts.spark, facts.path):
        by_day = redo.read(facts.schema).groupBy("date_key")
        resumed_plan = dict(by_day.agg(ceil(count("*") / rows_per_file)).collect())
        compact_partitions(facts, redo, resumed_plan)
        redo.close()
    if plan := plan_compaction(facts, first_open_day, rows_per_file):
        redo = stage_for_compaction(facts, plan)
        compact_partitions(facts, redo, plan)
        redo.close()
    return sorted(resumed_plan | plan)


def count_files_per_day(facts: Table) -> DataFrame:
    """Return ``n_facts`` and ``n_files`` per ``date_key`` without reading any data columns."""
    per_file = facts.read_filed().groupBy("date_key", FILE).count()
    return per_file.groupBy("date_key").agg(
        F.sum("count").alias("n_facts"), count("*").alias("n_files")
    )


def plan_compaction(
    facts: Table, first_open_day: int, rows_per_file: int = ROWS_PER_FILE
) -> dict[int, int]:
    """Return the target file count by date key for closed partitions with too many files."""
    closed_days = count_files_per_day(facts).filter(col("date_key") < first_open_day)
    target = ceil(col("n_facts") / rows_per_file)
    return dict(
        closed_days.filter(col("n_files") > target).select("date_key", target).collect()
    )


def stage_for_compaction(facts: Table, plan: Mapping[int, int]) -> Redo:
    """Copy the planned partitions to a redo log so their rows survive the overwrite."""
    rows = facts.read_filed().filter(col("date_key").isin(*plan))
    return Redo.write(facts.path, rows.drop(FILE))


def compact_partitions(facts: Table, redo: Redo, plan: Mapping[int, int]) -> None:
    """Rewrite each planned partition from the redo log into at most its target number of files."""
    date_keys = list(plan)
    file_counts = list(plan.values())
    task_offsets = [0, *accumulate(file_counts)][:-1]

    def lookup(values: list[int]) -> Column:
        return map_from_arrays(lit(date_keys), lit(values))[col("date_key")]

    # Each task writes one file. Hash by original file so a stream reads its rows in one batch.
    task_id = (lookup(task_offsets) + pmod(F.hash(ORIGIN), lookup(file_counts))).cast(
        "int"
    )
    rows = redo.read(facts.filed_schema).filter(col("date_key").isin(date_keys))
    facts.replace_partitions(rows.repartitionById(sum(file_counts), task_id))
