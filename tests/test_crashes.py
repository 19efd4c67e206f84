"""Test that no data is lost when a job crashes between deleting and rewriting a partition."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from hazelake import schemas
from hazelake.config import DAY
from hazelake.plans import compaction
from hazelake.plans.rollup import DailyRollup
from hazelake.sources.table import Table, empty_dataframe
from hazelake.streaming.catalog import start_live_table
from hazelake.streaming.means import DailyTotals, HourlyMeans
from hazelake.streaming.monitors import ExceedanceAlerts
from tests.builders import (
    AS_OF,
    make_fact,
    make_df,
    make_measurement,
    minutes,
    make_star,
    values,
)
from tests.test_streams import write_and_stream_rows


@pytest.fixture
def dying_half_way(monkeypatch):
    """Return a context manager in which a partition overwrite empties its first partition and fails."""

    def truncate_partition_and_crash(table: Table, df) -> None:
        partition_path = (
            f"{table.path}/{table.partition_by}={min(table.partitions_of(df))}"
        )
        empty_dataframe(table.spark, table.schema).write.parquet(
            partition_path, "overwrite", table.partition_by
        )
        assert not list(Path(partition_path).rglob("part-*"))
        raise OSError("made-up failure")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(Table, "replace_partitions", truncate_partition_and_crash)
            yield

    return inject_failure


def test_log_upsert_preserves_other_runs_after_crash(spark, lake, dying_half_way):
    def upsert_log_entry(run_id: str, status: str) -> None:
        entry = {"run_id": run_id, "executed_at": AS_OF, "status": status}
        lake.ingestion_log.upsert(make_df(spark, schemas.INGESTION_LOG, [entry]))

    upsert_log_entry("other", "loaded")
    upsert_log_entry("rerun", "quality_alert")
    with dying_half_way():
        upsert_log_entry("rerun", "loaded")
    assert values(lake.ingestion_log.read(), "run_id") == ["other", "rerun"]
    upsert_log_entry("new", "loaded")
    upsert_log_entry("rerun", "loaded")
    stored_df = spark.read.parquet(f"{lake.root}/meta/ingestion_log")
    assert values(stored_df, "run_id") == ["new", "other", "rerun"]
    assert values(stored_df, "status") == 3 * ["loaded"]


def test_rollup_preserves_history_after_crash(spark, tmp_path, dying_half_way):
    star = make_star(spark, [make_fact(10)])
    rollup = DailyRollup(spark, str(tmp_path / "rollup"))
    late_df = make_df(
        spark, schemas.MEASUREMENT, [make_measurement(2, 5.0, location_id=1)]
    )
    rollup.add_facts(star)
    with dying_half_way():
        rollup.merge(late_df, star, load_number=1)
    rollup.merge(late_df, star, load_number=1)
    assert values(rollup.read(), "n_facts", "value_sum") == [(2, 15)]


@pytest.mark.parametrize(
    "kind, count", [(HourlyMeans, "n_measurements"), (ExceedanceAlerts, "n_rows")]
)
def test_live_table_preserves_earlier_batches_after_crash(
    spark, tmp_path, dying_half_way, kind, count
):
    table = kind(spark, str(tmp_path / "live"))
    source_dir = tmp_path / "inbox"
    table.catch_up(
        write_and_stream_rows(spark, source_dir, make_measurement(1, 20.0, AS_OF))
    )
    stream_df = write_and_stream_rows(
        spark, source_dir, make_measurement(2, 20.0, AS_OF + minutes(40))
    )
    with dying_half_way():
        table.catch_up(stream_df)
    assert values(table.catch_up(stream_df), count) == [2]


def test_compaction_does_not_lose_or_duplicate_rows_after_crash(
    spark, lake, tmp_path, dying_half_way
):
    def append_batch(batch_id: int) -> None:
        rows = [
            make_fact(batch_id, AS_OF + day * DAY, measurement_id=batch_id)
            for day in (0, 0, 1, 2)
        ]
        lake.fact_measurement.append(make_df(spark, schemas.FACT_MEASUREMENT, rows))

    def list_data_files() -> set[Path]:
        return set(Path(table.path).rglob("*.parquet"))

    def refresh_live_counts() -> list:
        start_live_table(
            lake, "daily_totals", str(tmp_path / "live")
        ).awaitTermination()
        return values(
            DailyTotals(spark, str(tmp_path / "live"), lake.star).read(), "n_facts"
        )

    table = lake.fact_measurement
    star = make_star(spark, [make_fact(0, AS_OF + day * DAY) for day in range(3)])
    for name in ("dim_date", "dim_location", "dim_pollutant"):
        getattr(lake, name).append(getattr(star, name))
    append_batch(1)
    assert refresh_live_counts() == [1, 1, 2]
    append_batch(2)
    append_batch(3)
    expected_rows = values(table.read())
    open_partition_files = {
        path for path in list_data_files() if path.parent.name == "date_key=20260709"
    }

    with dying_half_way():
        compaction.compact_facts(table, 20260709, rows_per_file=4)
    assert values(table.read()) == expected_rows
    compaction.compact_facts(table, 20260709, rows_per_file=4)
    assert values(table.read()) == expected_rows and open_partition_files < (
        compacted_files := list_data_files()
    )
    (_, first_day_file_count), *other_days = values(
        compaction.count_files_per_day(table), "date_key", "n_files"
    )
    assert first_day_file_count <= 2 and other_days == [(20260708, 1), (20260709, 3)]
    assert (
        compaction.compact_facts(table, 20260709, rows_per_file=4) == []
        and list_data_files() == compacted_files
    )
    assert refresh_live_counts() == [3, 3, 6]
