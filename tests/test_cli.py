"""End-to-end CLI tests, from an empty directory to query results."""

import json
from pathlib import Path

import pytest

from hazelake import Lake, Scope, Snapshot
from hazelake.cli import main
from hazelake.reports import REPORTS
from hazelake.session import run_concurrently
from hazelake.streaming.monitors import SensorBoard
from tests.builders import AS_OF, make_payload, make_reading, values, write_snapshot


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command on the test lake and returns its exit code."""
    return lambda name, *args: main(
        [name, "--lake", str(tmp_path / "lake"), *map(str, args)]
    )


@pytest.fixture
def answer(command, tmp_path_factory):
    """Return a function that runs a CLI command on the test lake and returns its output records."""

    def run_and_read_output(*args) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("answer") / "rows"
        assert command(*args, "--output", output_dir, "--format", "json") == 0
        lines = "".join(
            part.read_text() for part in output_dir.glob("part-*")
        ).splitlines()
        return [json.loads(line) for line in lines]

    return run_and_read_output


def drop(landing_dir: Path, payload: dict) -> None:
    landing_dir.mkdir(exist_ok=True)
    payload_json = json.dumps(payload, default=lambda timestamp: timestamp.isoformat())
    (landing_dir / f"{payload['run_id']}.json").write_text(payload_json)


def test_daily_workflow_end_to_end(spark, command, answer, tmp_path):
    landing_dir = tmp_path / "landing"
    as_of = AS_OF.isoformat()
    assert command("setup") == 0

    drop(
        landing_dir,
        make_payload("morning", make_reading((1, "P1", "30"), (2, "P2", "20"))),
    )
    assert command("stream", landing_dir, "--until-caught-up", "--max-value", 1) == 0
    assert [alert["main_rule"] for alert in answer("alerts")] == ["accuracy"]

    assert command("replay", "morning") == 0
    assert answer("alerts") == answer("recover") == []
    assert command("compact", "2026-07-08") == 0
    assert answer("sql", "SELECT count(*) AS n FROM fact_measurement") == [{"n": 2}]
    assert answer("report", "dashboard_kpis", "--clock", as_of) == [
        {"pct_above_limit": 100.0, "best_hour": 11, "active_sensors": 1}
    ]
    assert (
        answer("report", "location_means", "--clock", as_of, "--box", 45, 46, 4, 5)
        == []
    )

    assert command("live", "sensor_board", tmp_path / "board", "--until-caught-up") == 0
    assert values(SensorBoard(spark, str(tmp_path / "board")).read(), "band") == [
        "moderate"
    ]


def test_malformed_response_returns_nonzero_exit_code(command, tmp_path):
    drop(
        tmp_path / "landing",
        make_payload("down", body="<html>a made-up error page</html>"),
    )
    assert command("ingest", tmp_path / "landing") == 1


def test_saved_models_generate_predictions(
    spark, command, answer, hostile_dir, tmp_path
):
    def train_and_predict(model: str, column: str) -> list:
        assert command("train", model, tmp_path / model) == 0
        rows = answer("predict", model, tmp_path / model, "--clock", "2026-10-26T01:45")
        return sorted(row[column] for row in rows)

    assert command("setup", "--history", hostile_dir) == 0
    assert set(train_and_predict("next_hour", "hour_start")) == {
        "2026-10-26T02:00:00.000"
    }
    assert set(train_and_predict("next_day_risk", "local_date")) == {"2026-10-27"}
    sensors_df = Snapshot(spark, hostile_dir).read("dim_sensor")
    assert train_and_predict("sensor_faults", "sensor_id") == values(
        sensors_df, "sensor_id"
    )


def test_maintenance_commands_write_their_results(spark, hostile_dir, tmp_path):
    export_args = ["export", "--clock", "2026-10-25T23:30"]
    for args in (
        ["repair"],
        ["release"],
        [*export_args, "map"],
        [*export_args, "extract"],
    ):
        assert main([*args, str(tmp_path), "--snapshot", hostile_dir]) == 0
    written_tables = {
        path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("part-*")
    }
    repair_tables = {"fact_measurement", "removed_facts"}
    release_tables = {"released", "quarantine"}
    assert written_tables == {
        *repair_tables,
        *release_tables,
        "map_layer",
        "star_extract",
    }


def test_routes_command_reads_input_tables(answer, tmp_path):
    tables_dir = Path(
        write_snapshot(tmp_path / "tables", route_requests=[(1, 7, None, None, 500)])
    )
    (row,) = answer(
        "routes",
        tables_dir / "path_segments.parquet",
        tables_dir / "route_requests.parquet",
    )
    assert row["status"] == "no_measured_route"


def test_every_report_runs_on_an_empty_lake(spark, lake: Lake):
    tasks = [
        lambda report=report: report(lake, Scope(AS_OF)).count()
        for report in REPORTS.values()
    ]
    row_counts = dict(zip(REPORTS, run_concurrently(spark, *tasks)))
    assert {name: count for name, count in row_counts.items() if count} == {
        "air_summary": 1,
        "dashboard_kpis": 1,
        "fact_fingerprint": 1,
        "hour_slots": 24,
        "constraint_audit": 47,
        "coverage_grid": 61 * 101,
    }
