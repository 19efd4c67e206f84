"""A Parquet table with a declared schema that supports appends and partition rewrites."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from secrets import randbits

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.sources import folders
from hazelake.sources.redo import Redo

BaseReader = Callable[[], DataFrame] | None

# Lineage columns: a row's current file and the file it was originally written to.
FILE, ORIGIN = "file", "origin"

# Hadoop stages completed task output in a directory named after this attempt id, then commits
# everything in it. With the default of 0, a retry would also commit the output of a killed job.
_WRITE_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows is empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def dynamic_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that supports one writer at a time.

    Attributes:
        partition_by: The partition column. It must have low cardinality, such as a date or a
            bucket number. Only partitioned tables can be rewritten.
        sort_by: The sort order within each file, which lets filters skip row groups.
        inherited: A reader for immutable base rows that belong to the table but live elsewhere.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    inherited: BaseReader = None

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return folders.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(empty_dataframe(self.spark, self.schema), rebalance=False)

    def import_rows(self, df: DataFrame) -> None:
        """Import historical rows unless the table has rows of its own. Idempotent."""
        if not self.exists() or self.read_own().isEmpty():
            self.append(df, rebalance=False)

    def read(self) -> DataFrame:
        """Read the current rows, including inherited ones. A missing table is treated as empty."""
        own_df = self.read_own()
        return (
            own_df if self.inherited is None else own_df.unionByName(self.inherited())
        )

    def read_own(self) -> DataFrame:
        """Read the rows written to this table, excluding inherited rows."""
        if self.exists():
            df = (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(self.schema.names)
            )
        else:
            df = empty_dataframe(self.spark, self.schema)
        if redo := Redo.unpublished(self.spark, self.path):
            redo_df = redo.read(self.schema)
            is_replaced = col(self.partition_by).isin(self.partitions_of(redo_df))
            return df.filter(~is_replaced).unionByName(redo_df)
        return df

    def read_filed(self) -> DataFrame:
        """Read the data files directly, with the ``file`` and ``origin`` lineage columns."""
        if not self.exists():
            return empty_dataframe(
                self.spark, schemas.struct(self.filed_schema, **{FILE: schemas.STRING})
            )
        return _with_file_lineage(
            self.spark.read.schema(self.filed_schema).parquet(self.path)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream rows as they are appended to this table's directory.

        Compacted rows are re-emitted with their ``origin`` unchanged.
        """
        # Batches put the partition column last, but a stream cannot infer that from an empty table.
        fields = sorted(
            self.filed_schema, key=lambda field: field.name == self.partition_by
        )
        reader = folders.create_stream_reader(self.spark, max_files).schema(
            StructType(fields)
        )
        # A file missing at read time was compacted; its replacement arrives in a later batch.
        df = reader.option("ignoreMissingFiles", True).parquet(self.path)
        return _with_file_lineage(df).select(self.filed_schema.names)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows. Disable ``rebalance`` to skip a shuffle when copying well-sized files."""
        self.finish_rewrite()
        df = df.select(self._typed_columns)
        writer = self._sorted(self._balanced(df) if rebalance else df).write
        writer = writer.partitionBy(*self._partitions).option(
            _WRITE_ATTEMPT_KEY, randbits(31)
        )
        writer.parquet(self.path, mode="append")

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of the partition column in ``df``."""
        return df.agg(collect_set(self.partition_by)).first()[0]

    def rewrite(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically overwrite partitions with the result of applying ``transform`` to their rows.

        A partition for which ``transform`` returns no rows is left unchanged.
        """
        if self.partition_by is None or self.inherited is not None:
            raise ValueError(f"{self.path} can only be appended to")
        self.finish_rewrite()
        if partitions:
            existing_df = self.read().filter(col(self.partition_by).isin(*partitions))
            updated_df = self._balanced(
                transform(existing_df).select(self._typed_columns)
            )
            redo = Redo.write(self.path, updated_df)
            self.replace_partitions(redo.read(self.schema))
            redo.close()

    def finish_rewrite(self) -> None:
        """Replay the redo log to complete an interrupted rewrite, if there is one."""
        if redo := Redo.unpublished(self.spark, self.path):
            df = redo.read(self.filed_schema)
            # Compacted rows with the same origin must stay in the same file.
            if not df.filter(col(ORIGIN).isNotNull()).isEmpty():
                df = df.repartition(self.partition_by, ORIGIN)
            self.replace_partitions(df)
            redo.close()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``. A crash can lose them, so retain the source data."""
        dynamic_overwrite_writer(self._sorted(df), self.partition_by).parquet(self.path)

    def upsert(self, df: DataFrame, key: Sequence[str], partitions: Collection) -> None:
        """Upsert rows by ``key`` into ``partitions``. A key must never move between partitions."""
        df = df.select(self._typed_columns)
        self.rewrite(
            partitions,
            lambda existing_df: existing_df.join(
                df, list(key), "left_anti"
            ).unionByName(df),
        )

    @property
    def filed_schema(self) -> StructType:
        """The physical schema of the data files. Only compacted files contain ``origin``."""
        return schemas.struct(self.schema, **{ORIGIN: schemas.STRING})

    @property
    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def _typed_columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        return df.hint("rebalance", *self._partitions)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self._partitions, *self.sort_by)
            if self.sort_by
            else df
        )


def _with_file_lineage(scan_df: DataFrame) -> DataFrame:
    file_name = col("_metadata.file_name")
    return scan_df.withColumns({FILE: file_name, ORIGIN: coalesce(ORIGIN, file_name)})
