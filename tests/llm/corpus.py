"""Shared test data, helpers and reference implementations. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, udf

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, added to inputs to test for name collisions.
_CONFLICTING_COLUMN_NAMES = (
    "id row key size count score position word words ids fingerprint component_id first place "
    "target host path rule group vector labels turns tokens"
).split()
_SYLLABLES = "ka lo mi nu ré sa ti vo ßu an el or".split()


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return texts covering nulls, blanks, Unicode case and whitespace, and very long inputs."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  WORDS",
        " It's 12.5 ÉTÉ İİ ΟΔΟΣ K e\u0301 \u0301x a\u00a0b\u2003c\x85d \x00\x1f 漢字 😀\n\n end ",
        "x" * 3000,
        generate_text(Random(0), 110_000),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMN_NAMES, lit("extra")))


def with_task_failures(df: DataFrame, id_column: str) -> DataFrame:
    """Return the same rows, injecting failures partway through first task attempts."""

    @udf("long")
    def fail_on_first_attempt(row_id):
        if row_id and row_id % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return row_id

    return df.withColumn(id_column, fail_on_first_attempt(id_column))


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def compute_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using set unions."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
