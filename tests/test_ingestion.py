"""Tests for the ingestion job, from landing files to log tables, and for failure recovery."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazelake import Lake, schemas
from hazelake.plans.publish import export_snapshot
from hazelake.plans.recovery import recover_runs, reload_silver
from hazelake.queries.quality import quality_report
from hazelake.sources.landing import land_payloads, keep_latest_deliveries, read_landed
from hazelake.streaming.catalog import LIVE_TABLES, start_live_table
from hazelake.streaming.ingest import start_ingestion
from tests.builders import AS_OF, make_df, minutes, make_payload, make_reading, values

LOGGED_AT = datetime(2026, 7, 8)
VALID_READING = make_reading(
    (1, "P1", "20"), (2, "P2", "10"), (3, "temperature", "21.5")
)
REVISED_RELOCATED_READING = make_reading(
    (1, "P1", "30"), (9, "P2", "10"), latitude="45"
)

# The body of the "broken" payload is deliberately truncated to make it invalid JSON.
RESPONSES = [
    make_payload("first:+", VALID_READING),
    make_payload("half", make_reading((4, "P1", "-1"), (5, "P0", "3"), sensor_id=2)),
    make_payload(
        "poor",
        make_reading((6, "P0", "1"), (7, "P1", "1"), (8, "P2", "2"), sensor_id=3),
    ),
    make_payload("empty"),
    make_payload("broken", body=json.dumps([VALID_READING])[:-1]),
    make_payload("again", REVISED_RELOCATED_READING, as_of=AS_OF + minutes(1)),
]
EXPECTED_OUTCOMES = [
    ("again", "loaded", 2, 2, 0, 100.0, 1, 1),
    ("broken", "failed", None, None, None, None, None, None),
    ("empty", "quality_alert", 0, 0, 0, 0.0, 0, 0),
    ("first:+", "loaded", 2, 2, 0, 100.0, 2, 0),
    ("half", "loaded", 2, 1, 1, 50.0, 1, 0),
    ("poor", "quality_alert", 3, 1, 2, 33.33, 0, 0),
]
EXPECTED_FACTS = [
    (1, "first:+", 1, 20),
    (2, "first:+", 1, 10),
    (5, "half", 2, 3),
    (9, "again", 1, 10),
]


def create_payloads_df(spark, responses):
    return make_df(spark, schemas.FEED_PAYLOAD, responses)


def facts(lake: Lake) -> list:
    return values(
        lake.star().flattened(), "measurement_id", "run_id", "sensor_id", "value_ug_m3"
    )


def read_live_table(lake: Lake, name: str, folder: Path):
    start_live_table(lake, name, str(folder)).awaitTermination()
    return LIVE_TABLES[name](lake, str(folder)).read()


def assert_all_responses_ingested(lake: Lake) -> None:
    parsed_run_ids = sorted(
        run_id for run_id, status, *_ in EXPECTED_OUTCOMES if status != "failed"
    )
    assert facts(lake) == EXPECTED_FACTS
    assert values(lake.silver.read(), "measurement_id") == [1, 1, 2, 5, 6, 9]
    assert values(lake.quarantine.read(), "measurement_id") == [4, 7, 8]
    assert values(lake.bronze.read(), "run_id") == parsed_run_ids
    assert values(lake.ingestion_log.read(), "run_id") == parsed_run_ids
    assert values(lake.quality_log.read(), "run_id") == sorted(parsed_run_ids * 5)


def crash(*_, **__):
    raise OSError("made-up failure")


def test_stream_matches_batch_after_crash_and_restart(
    spark, lake, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    land_payloads(create_payloads_df(spark, RESPONSES[:3]), landing_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.ingestion_log, "upsert", crash)
        start_ingestion(lake, landing_dir, every=None).awaitTermination()
    assert facts(lake) == EXPECTED_FACTS[:3] and lake.ingestion_log.read().isEmpty()

    land_payloads(create_payloads_df(spark, RESPONSES[3:]), landing_dir)
    start_ingestion(lake, landing_dir, every=None).awaitTermination()
    assert_all_responses_ingested(lake)


def test_response_without_envelope_uses_file_name_and_mtime(spark, tmp_path):
    landed_at = AS_OF.replace(tzinfo=timezone.utc).timestamp()
    for filename, content in {
        "run+1 é.json": "[\n]\n",
        ".unfinished.json": "[",
    }.items():
        (tmp_path / filename).write_text(content)
        os.utime(tmp_path / filename, (landed_at, landed_at))
    landed_df = read_landed(spark, str(tmp_path))
    assert values(landed_df, "run_id", "as_of", "body") == [
        ("run+1 é", AS_OF, "[\n]\n")
    ]


def test_deduplication_keeps_latest_delivery_per_run(spark, scratch, tmp_path):
    latest_payload = make_payload("run", VALID_READING, as_of=AS_OF + minutes(0.0001))
    land_payloads(
        create_payloads_df(spark, [latest_payload, make_payload("run")]), str(tmp_path)
    )
    landed_df = keep_latest_deliveries(
        scratch.stage(read_landed(spark, str(tmp_path))), scratch
    )
    assert values(landed_df, "as_of", "body") == [
        (latest_payload["as_of"], latest_payload["body"])
    ]


def test_malformed_envelope_keeps_run_id_with_null_body(spark, tmp_path):
    # Deliberately malformed envelopes: truncated JSON and an invalid timestamp.
    (tmp_path / "1.json").write_text('{"run_id": "cut \\"off\\"", "body": "[]')
    (tmp_path / "2.json").write_text(
        '{"as_of": "noon", "run_id": "undated", "body": "[]"}'
    )
    landed_df = read_landed(spark, str(tmp_path))
    assert values(landed_df, "run_id", "body") == [
        ('cut "off"', None),
        ("undated", None),
    ]
