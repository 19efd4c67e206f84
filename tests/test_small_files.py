"""Tests that small files add little overhead and large ones are split. All data is synthetic."""

from pathlib import Path

import pytest

from hazelake import schemas
from hazelake.plans import recovery
from hazelake.sources import folders, small_files
from hazelake.sources.attempts import STORED
from hazelake.sources.landing import land_payloads, read_landed
from hazelake.sources.scratch import Scratch
from hazelake.streaming.ingest import start_ingestion
from tests.builders import make_df, make_measurement, make_payload, run, values
from tests.test_storage import list_part_files, write_silver


def list_entries_recursively(folder) -> list[str]:
    """Return the sorted relative paths of all entries under a directory, including hidden ones."""
    return sorted(str(path.relative_to(folder)) for path in Path(folder).rglob("*"))


@pytest.fixture
def tasks_staging(monkeypatch):
    """Return a function that counts the tasks a job would use to stage a given column.

    The job is aborted at the first staged DataFrame that contains the column.
    """

    def count_tasks(column: str, job) -> int:
        original_stage = Scratch.stage
        partition_counts = []

        def stage_or_abort(scratch, df, *args):
            if column not in df.columns:
                return original_stage(scratch, df, *args)
            partition_counts.append(df.rdd.getNumPartitions())
            raise OSError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(Scratch, "stage", stage_or_abort)
            job()
        return partition_counts[0]

    return count_tasks


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def tiny_files(tmp_path, cores) -> str:
    folder = tmp_path / "2026-07-07"
    folder.mkdir()
    for i in range(100 * cores):
        (folder / str(i)).write_text("[]")
    return str(folder)


def test_run_is_written_as_single_file_with_content_based_name(lake):
    write_silver(lake, "a", [make_measurement(1, run_id="a")])
    (original_file,) = list_part_files(lake.root)
    assert list_entries_recursively(original_file.parent) == [original_file.name]
    write_silver(lake, "a", [make_measurement(1, run_id="a")])
    assert list_part_files(lake.root) == {original_file}
    write_silver(
        lake, "ab", [make_measurement(2, run_id="a"), make_measurement(3, run_id="b")]
    )
    assert original_file not in list_part_files(lake.root)
    assert values(lake.silver.read(), "run_id", "measurement_id") == [
        ("a", 2),
        ("b", 3),
    ]


def test_rerun_can_switch_between_single_and_multiple_files(lake, monkeypatch):
    monkeypatch.setattr(small_files, "_MAX_ROWS_PER_FILE", 2)
    for ids in ([1], [2, 3, 4], [5]):
        write_silver(lake, "a", [make_measurement(id_, run_id="a") for id_ in ids])
        assert values(lake.silver.read(), "measurement_id") == ids


def test_rerun_overwrites_its_quarantine_file(spark, lake):
    written_files = set()
    for ids in ([1, 2], [2], []):
        rejected_df = make_df(
            spark,
            lake.quarantine.schema,
            [make_measurement(n, run_id="a") for n in ids],
        )
        lake.quarantine.replace(make_df(spark, schemas.RUN, [run("a")]), rejected_df)
        assert values(lake.quarantine.read(), "measurement_id") == ids
        written_files |= list_part_files(lake.root)
    assert len(written_files) == 1


def test_stream_reads_many_files_per_task(lake, tiny_files, tasks_staging, cores):
    def run_ingestion() -> None:
        start_ingestion(lake, tiny_files, every=None).awaitTermination()

    assert tasks_staging("readings", run_ingestion) <= cores + 1


def test_overlapping_scans_restore_session_config(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    first_scan = folders.even_scans(spark)
    second_scan = folders.even_scans(spark)
    first_scan.__enter__()
    with second_scan:
        first_scan.__exit__(None, None, None)
        assert spark.conf.get(conf_key, None) is not None
    assert spark.conf.get(conf_key, None) is None


@pytest.fixture
def many_stored_runs(spark, lake, cores):
    """Return a lake whose runs passed the quality gate and wrote silver rows but are not logged."""
    run_ids = [str(i) for i in range(50 * cores)]
    write_silver(
        lake, run_ids, [make_measurement(1, run_id=run_id) for run_id in run_ids]
    )
    report_df = make_df(spark, schemas.RUN, map(run, run_ids)).selectExpr(
        "*", "true AS passed"
    )
    lake.attempts.mark([lake.attempts.begin(report_df).name], STORED)
    return lake


def test_reload_reads_many_runs_per_task(many_stored_runs, tasks_staging, cores):
    assert (
        tasks_staging("value", lambda: recovery.reload_silver(many_stored_runs))
        <= cores + 1
    )


def test_each_payload_lands_as_one_file_without_sidecar_files(spark, tmp_path):
    payloads_df = make_df(
        spark,
        schemas.FEED_PAYLOAD,
        [make_payload("a:é"), make_payload("b") | {"body": None}],
    )
    for _ in range(2):
        land_payloads(payloads_df, str(tmp_path))
    assert len(list_entries_recursively(tmp_path)) == 4
    landed_df = read_landed(spark, str(tmp_path)).select(payloads_df.columns)
    assert values(landed_df) == values(payloads_df.union(payloads_df))


def test_recovery_reads_many_runs_per_task(many_stored_runs, tasks_staging, cores):
    assert (
        tasks_staging("value", lambda: recovery.recover_runs(many_stored_runs))
        <= cores + 1
    )


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["mounted", "other file system"]
)
def test_rearchiving_response_replaces_its_file(spark, lake, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(small_files, "make_if_mounted", lambda *_: None)
    schema = schemas.struct(schemas.RUN, body=schemas.STRING)
    written_files = set()
    for body in ("[ ]", "[]"):
        lake.bronze.archive(make_df(spark, schema, [run("a") | {"body": body}]))
        (part_file,) = Path(lake.root).rglob("part-*.txt")
        assert part_file.read_text() == f"{body}\n"
        written_files.update(list_entries_recursively(part_file.parent))
    assert (len(written_files) == 1) == is_mounted
