"""An incrementally updated aggregate table that applies each numbered load at most once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.sources.scratch import Scratch
from hazelake.sources.table import Table


@dataclass(frozen=True)
class RunningTotals:
    """Running totals per key, tracking the ``first_load`` and ``last_load`` that updated each row.

    A load skips rows whose ``last_load`` is at least its own number. Retries are therefore
    idempotent, even if the first attempt overwrote only some partitions.

    Attributes:
        partition_by: A key column, such as a date. A load rewrites only the partitions it affects.
        measures: Maps each measure to the aggregate function that merges its partial values.
        derived: Expressions that compute the remaining columns, such as a mean, from the measures.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: str
    measures: Mapping[str, Callable[[str], Column]]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._table.read()

    def add(self, totals_df: DataFrame, load_number: int) -> None:
        """Merge one load's totals into the table. Loads must arrive in ``load_number`` order."""
        load_number_col = lit(load_number).cast(schemas.LONG)
        with Scratch(self.spark) as scratch:
            delta_df, (partitions,) = scratch.stage_measuring(
                totals_df, [collect_set(self.partition_by)]
            )
            delta_df = delta_df.withColumns(
                {"first_load": load_number_col, "last_load": load_number_col}
            )
            self._table.rewrite(
                partitions,
                lambda existing_df: self._combine(existing_df, delta_df, load_number),
            )

    @property
    def _table(self) -> Table:
        schema = schemas.struct(
            self.schema, first_load=schemas.LONG, last_load=schemas.LONG
        )
        return Table(self.spark, self.path, schema, self.partition_by)

    def _combine(
        self, existing_df: DataFrame, delta_df: DataFrame, load_number: int
    ) -> DataFrame:
        applied_df = existing_df.filter(col("last_load") >= load_number)
        pending_df = delta_df.join(applied_df, list(self.key), "left_anti")
        aggregates = {**self.measures, "first_load": F.min, "last_load": F.max}
        return (
            existing_df.unionByName(pending_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
            .withColumns(dict(self.derived))
        )
