"""Tests for overwrite and append semantics, and for scratch storage of intermediate results."""

import json
from datetime import date
from pathlib import Path

import pytest

from hazelake import Scope, Snapshot, schemas
from hazelake.config import DAY
from hazelake.plans import publish
from hazelake.session import run_concurrently, session_settings
from hazelake.sources import run_table, scratch
from hazelake.sources.lake import WAREHOUSE_TABLES
from tests.builders import (
    AS_OF,
    make_fact,
    make_df,
    location,
    make_measurement,
    run,
    make_star,
    values,
    write_snapshot,
)


def list_part_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def write_silver(lake, run_ids, rows) -> None:
    runs_df = make_df(lake.spark, schemas.RUN, map(run, run_ids))
    lake.silver.replace(runs_df, make_df(lake.spark, schemas.MEASUREMENT, rows))


@pytest.mark.parametrize("max_lookups", [500, 0], ids=["runs looked up", "days listed"])
def test_rerun_replaces_its_own_rows_even_when_empty(lake, monkeypatch, max_lookups):
    monkeypatch.setattr(run_table, "_MAX_LOOKUPS", max_lookups)
    write_silver(lake, "abc", [make_measurement(1, run_id=run_id) for run_id in "abc"])
    write_silver(lake, ["a", "b", "never"], [make_measurement(2, run_id="a")])
    assert values(lake.silver.read(), "run_id", "measurement_id") == [
        ("a", 2),
        ("c", 1),
    ]
    assert values(lake.silver.read(["c"]), "run_id", "year", "month", "day") == [
        ("c", 2026, 7, 7)
    ]
    assert not list(Path(lake.root).rglob("run=never*"))


def facts(spark, *ids):
    return make_df(
        spark,
        schemas.FACT_MEASUREMENT,
        [make_fact(5, measurement_id=id_) for id_ in ids],
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, lake):
    table = lake.fact_measurement
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202607070905_0001_m_000000"
    facts(spark, 1).write.parquet(orphaned_task_dir, partitionBy="date_key")
    assert table.read().isEmpty()
    table.append(facts(spark, 1, 2))
    assert values(table.read(), "measurement_id") == [1, 2]


def test_stream_can_be_opened_on_empty_table(spark, lake, tmp_path):
    lake.fact_measurement.create()
    stream_df = lake.fact_measurement.stream()
    output_path = str(tmp_path / "copy")
    lake.fact_measurement.append(facts(spark, 1))
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert values(spark.read.parquet(output_path).drop("origin")) == values(
        facts(spark, 1)
    )


def test_import_rejects_mismatched_pollutant_keys(spark, lake, tmp_path):
    history_path = write_snapshot(
        tmp_path / "history", dim_pollutant=[(1, "P2", "PM2.5")]
    )
    lake.seed_pollutants()
    with pytest.raises(ValueError, match="pollutant"):
        lake.import_tables(Snapshot(spark, history_path), WAREHOUSE_TABLES)


def test_bronze_archive_round_trips_bodies_unchanged(spark, lake):
    def archive(bodies):
        rows = [run(run_id) | {"body": body} for run_id, body in bodies.items()]
        lake.bronze.archive(
            make_df(spark, schemas.struct(schemas.RUN, body=schemas.STRING), rows)
        )

    assert lake.bronze.read().isEmpty()
    bodies = {"a:b+c": '[{"x": "é\\u00e9😀"}]', "a+b:c": "\r\n[\r]\n\n", "": "[]"}
    archive(bodies | {"": "[ ]"})
    archive({"": "[]"})
    assert dict(values(lake.bronze.read(), "run_id", "body")) == bodies
    assert values(lake.bronze.read(["a:b+c", "unknown"]), "run_id", "as_of") == [
        ("a:b+c", AS_OF)
    ]
    assert lake.bronze.read([]).isEmpty()


def test_log_upsert_rewrites_only_partition_of_rerun(spark, lake):
    def make_log_df(*rows):
        return make_df(spark, schemas.INGESTION_LOG, rows)

    lake.ingestion_log.import_rows(
        make_log_df(("old", "job", AS_OF - DAY), ("rerun", "job", AS_OF))
    )
    files_before = list_part_files(lake.root)
    lake.ingestion_log.upsert(make_log_df(("new", "other", AS_OF)))
    assert files_before < list_part_files(lake.root)
    lake.ingestion_log.upsert(make_log_df(("rerun", "other", AS_OF + DAY)))
    assert [path.parent.name for path in files_before & list_part_files(lake.root)] == [
        "filed_on=2026-07-06"
    ]
    assert values(lake.ingestion_log.read(), "run_id", "job_id", "executed_at") == [
        ("new", "other", AS_OF),
        ("old", "job", AS_OF - DAY),
        ("rerun", "job", AS_OF + DAY),
    ]


def test_map_export_overwrites_previous_export_and_writes_json_numbers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for pm25 in (50, 20):
        star = make_star(spark, [make_fact(pm25)], [location(1, latitude="48.850001")])
        publish.export_map_layer(star, Scope(AS_OF), str(tmp_path))
    (file_uri,) = publish.read_map_layer(spark, str(tmp_path)).inputFiles()
    assert json.loads(Path(file_uri.removeprefix("file:")).read_text()) == dict(
        latitude=48.850001,
        longitude=2.35,
        pm25=20.0,
        band="moderate",
        within_limit=False,
        heat=0.5,
    )
    assert (tmp_path / "notes.txt").exists()


def test_extract_export_recovers_from_partial_write_and_is_idempotent(spark, tmp_path):
    star = make_star(
        spark, [make_fact(1, AS_OF - days_ago * DAY) for days_ago in (0, 6, 7)]
    )
    today = AS_OF.date()
    partial_file = tmp_path / f"star_extract/{today}/local_date={today}/part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("deliberately cut off for the test")
    publish.export_extract(star, today, str(tmp_path))
    extract_df = publish.read_extract(spark, today, str(tmp_path))
    assert values(extract_df, "local_date") == [date(2026, 7, 1), today]
    written_files = list_part_files(tmp_path)
    assert {path.parent.name for path in written_files} == {
        f"local_date=2026-07-0{n}" for n in (1, 7)
    }
    publish.export_extract(star, today, str(tmp_path))
    assert list_part_files(tmp_path) == written_files


@pytest.fixture
def shared_folder_setting(monkeypatch) -> str:
    """Patch in a test config key for the checkpoint dir; the real one can't change at runtime."""
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    return scratch.CHECKPOINT_SETTING


def test_scratch_cleans_up_only_its_own_directory(
    spark, tmp_path, shared_folder_setting
):
    (tmp_path / "other job").mkdir()
    with session_settings(spark, {shared_folder_setting: str(tmp_path)}):
        with pytest.raises(ZeroDivisionError), scratch.Scratch(spark) as scratch_space:
            assert scratch_space.stage(spark.range(3)).count() == 3 and list_part_files(
                tmp_path
            )
            raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["other job"]


def test_checkpoint_dir_is_required_on_cluster(
    spark, monkeypatch, shared_folder_setting
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=shared_folder_setting):
        scratch.get_checkpoint_dir(spark)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
