"""Tests that partitioned writes of the full fact table bound the input size of each task."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from hazelake import Snapshot
from hazelake.plans import publish
from hazelake.plans.repair import repair_facts
from hazelake.session import session_settings
from hazelake.sources import folders
from tests.builders import AS_OF, make_fact, make_star, write_snapshot

N_FILES, ROWS_PER_FILE = 4, 1000


@pytest.fixture
def star(spark, tmp_path, monkeypatch):
    """Yield a star schema with one day of facts in files that each fill the per-task size limit.

    Without that limit, Spark would read all the files in a single task.
    """
    star = make_star(spark, [make_fact(1)])
    path = str(tmp_path / "history/fact_measurement.parquet")
    template_row = star.fact_measurement.first()
    columns = {
        f.name: lit(template_row[f.name]).cast(f.dataType)
        for f in star.fact_measurement.schema
    }
    ids_df = spark.range(N_FILES * ROWS_PER_FILE, numPartitions=N_FILES)
    ids_df.withColumns(columns | {"measurement_id": col("id")}).drop(
        "id"
    ).write.parquet(path)
    max_file_size = max(file.stat().st_size for file in Path(path).glob("part-*"))
    monkeypatch.setattr(folders, "_BYTES_PER_TASK", max_file_size, raising=False)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield star.replacing(fact_measurement=spark.read.parquet(path))


def assert_rows_evenly_distributed(df) -> None:
    counts_per_file = (
        df.select(input_file_name().alias("file")).groupBy("file").count().collect()
    )
    assert [row["count"] for row in counts_per_file] == N_FILES * [ROWS_PER_FILE]


def test_repair_bounds_task_size(spark, star, tmp_path):
    empty_log_df = Snapshot(spark, write_snapshot(tmp_path / "empty")).read(
        "quality_log"
    )
    assert_rows_evenly_distributed(
        repair_facts(star, empty_log_df, str(tmp_path / "repaired")).kept
    )


def test_import_bounds_task_size(spark, star, lake, tmp_path):
    lake.import_tables(Snapshot(spark, str(tmp_path / "history")), ["fact_measurement"])
    assert_rows_evenly_distributed(lake.fact_measurement.read())


def test_extract_bounds_task_size(spark, star, tmp_path):
    publish.export_extract(star, AS_OF.date(), str(tmp_path))
    assert_rows_evenly_distributed(
        publish.read_extract(spark, AS_OF.date(), str(tmp_path))
    )
