"""Generate a synthetic adversarial snapshot with a high rate of edge cases.

Values, timestamps, coordinates and ids are sampled from small pools of edge cases, so ties,
duplicates, nulls and boundary values are common. Malformed strings are intentional test data.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from hazelake.config import RULES
from tests import builders
from tests.builders import minutes

_DASHBOARD_AS_OF = datetime(2026, 10, 25, 23, 30)
_BACKLOG_AS_OF = datetime(2026, 10, 26, 12, 5)
_LARGE_ID = 2**62

_RUN_IDS = [
    "007",
    "7",
    "a:b+c",
    "a+b:c",
    "A:B+C",
    "été/../x=1",
    "100%25 sure",
    "null",
    " ",
    "",
    "long" * 100,
    "__HIVE_DEFAULT_PARTITION__",
]
_VALID_VALUES = [
    "0",
    "-0",
    "1",
    "5",
    "15",
    "15.0000005",
    "20.05",
    "999",
    " 7 ",
    "1e1",
    "1_0",
    ".5",
]
_NON_NUMERIC_VALUES = ["", " ", None, "1d", "1__0", "x" * 5000]
_INVALID_VALUES = ["999.9", "-1", "nan", "-NaN", "inf", "1e999", *_NON_NUMERIC_VALUES]
_VALID_COORDINATES = [
    ("48.5", "1.9"),
    ("49.1000004", "2.9"),
    ("48.8500005", "2.35"),
    ("nan", "2.35"),
]
_INVALID_COORDINATES = [("0", "-0.0"), ("90.1", "nan"), (None, "2"), ("north", "181")]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-10-26T12:00:00",
    "2026-02-30 00:00:00",
    "0000-01-01 00:00:00",
]
_OUTDOOR_FLAGS = ["0", "0.0", "false", "", None]
_INDOOR_FLAGS = ["1", "FALSE", "nan", " "]
_UNUSUAL_REJECT_REASONS = ["accuracy,accuracy", "accuracy,freshness", " accuracy", ","]
_SENSOR_MODELS = ["DX-1", " dx-1 ", "dé-1", "", "  ", None]


def write_adversarial_snapshot(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    runs = _generate_runs(rng)
    readings_by_run = {
        run["run_id"]: _generate_readings(rng, run["as_of"]) for run in runs
    }
    readings_by_run["unknown run"] = _generate_readings(rng, _BACKLOG_AS_OF)
    return builders.write_snapshot(
        folder,
        feed_runs=runs,
        feed_readings=[
            {"run_id": run_id, "record_pos": record_pos, **reading}
            for run_id, run_readings in readings_by_run.items()
            for record_pos, reading in enumerate(run_readings)
        ],
        feed_payloads=_generate_payloads(rng, runs, readings_by_run),
        silver_measurements=_generate_silver(rng, runs),
        quarantined_measurements=_generate_quarantine(rng, runs),
        fact_measurement=_generate_facts(rng),
        dim_date=[
            builders.date_row(date(2026, 10, day)) for day in range(11, 27) if day != 21
        ],
        dim_pollutant=builders.POLLUTANT_ROWS,
        dim_sensor=[(key, key - 3, rng.choice(_SENSOR_MODELS)) for key in range(1, 20)],
        dim_location=_generate_locations(rng),
        ingestion_log=_generate_ingestion_log(rng),
        quality_log=_generate_quality_log(rng),
    )


def _choose_mostly_valid(
    rng: Random, valid: list, invalid: list, invalid_rate: float = 0.06
):
    return rng.choice(invalid if rng.random() < invalid_rate else valid)


def _generate_runs(rng: Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "job_id": rng.choice(["north", "south"]),
            "logical_date": rng.choice([None, date(2026, 9, 1)]),
            "as_of": _BACKLOG_AS_OF
            + rng.choice([0, 0, 15, 30.001, 55, 660]) * minutes(1),
        }
        for run_id in _RUN_IDS
    ]


def _generate_readings(rng: Random, as_of: datetime) -> list[dict]:
    readings = []
    for _ in range(rng.choice([0, 2, 30, 40, 60])):
        age_seconds = _choose_mostly_valid(
            rng, [0, 120, 300, 301, 600, 3600, -300], [3601, -301, 10**9], 0.1
        )
        event_time = (as_of - timedelta(seconds=age_seconds)).replace(microsecond=0)
        unpadded_time = f"{event_time:%Y-%m-%d}   {event_time.hour}:{event_time.minute}:{event_time.second}"
        latitude, longitude = _choose_mostly_valid(
            rng, _VALID_COORDINATES, _INVALID_COORDINATES
        )
        entries = [
            (
                _choose_mostly_valid(rng, range(2000), [None, _LARGE_ID, -1]),
                rng.choice(
                    ["P0", "P1", "P2", "P2", "humidity", "humidity", "p2", "P2 ", None]
                ),
                _choose_mostly_valid(rng, _VALID_VALUES, _INVALID_VALUES, 0.1),
            )
            for _ in range(rng.randrange(5))
        ]
        reading = builders.make_reading(
            *entries,
            sensor_id=_choose_mostly_valid(rng, range(25), [None, _LARGE_ID]),
            at=_choose_mostly_valid(
                rng, [event_time, unpadded_time], _INVALID_TIMESTAMPS
            ),
            id=_choose_mostly_valid(rng, range(15, 25), [None]),
            latitude=latitude,
            longitude=longitude,
            indoor=_choose_mostly_valid(rng, _OUTDOOR_FLAGS, _INDOOR_FLAGS, 0.2),
        )
        reading["sensor"]["sensor_type"]["name"] = rng.choice(_SENSOR_MODELS)
        if rng.random() < 0.05:
            reading["sensordatavalues"].insert(0, None)
        if rng.random() < 0.05:
            reading[rng.choice(["sensor", "location", "sensordatavalues"])] = None
        readings.extend([reading] * _choose_mostly_valid(rng, [1], [2]))
    return readings


def _generate_payloads(
    rng: Random, runs: list[dict], readings_by_run: dict
) -> list[dict]:
    def serialize_readings(run_id: str) -> str:
        text = json.dumps(
            readings_by_run[run_id], indent=rng.choice([None, 1]), ensure_ascii=False
        )
        return rng.choice(["", " \r\n"]) + text + rng.choice(["", "\n", "\r\n\n"])

    malformed_bodies = [
        None,
        "",
        "<html></html>",
        '{"error": 1}',
        '[{"id": 1}, {"id"',
        "[] []",
        "null",
    ]
    return [run | {"body": serialize_readings(run["run_id"])} for run in runs] + [
        builders.make_payload(f"broken {i}", as_of=_BACKLOG_AS_OF, body=text)
        for i, text in enumerate(malformed_bodies)
    ]


def _generate_measurement(
    rng: Random, runs: list[dict], index: int, value: float | None
) -> dict:
    run = rng.choice(runs)
    return builders.make_measurement(
        rng.randrange(900, 1200),
        value,
        at=run["as_of"].replace(microsecond=0) - rng.randrange(7) * minutes(30),
        run_id=run["run_id"],
        as_of=run["as_of"],
        record_pos=index // 2,
        value_pos=index % 2,
        sensor_id=_choose_mostly_valid(rng, range(25), [_LARGE_ID]),
        sensor_model=rng.choice(_SENSOR_MODELS),
        location_id=rng.randrange(15, 25),
        latitude=_choose_mostly_valid(
            rng, [48.85, 48.8500005, -0.0000005], [math.nan, None, 1e4, 0.0], 0.3
        ),
        longitude=_choose_mostly_valid(rng, [2.35], [0.0, 180.5, None], 0.3),
        altitude=rng.choice([35.0, None, math.inf, 1e12]),
        indoor=rng.random() < 0.2,
        pollutant_code=rng.choice(["P0", "P1", "P2", "P2", "P2"]),
    )


def _generate_silver(rng: Random, runs: list[dict]) -> list[dict]:
    concentrations = [0.0, 15.0, 15.0000005, 20.0, 30.0, 30.5, 999.0, 999.5, -2.0]
    rows = [
        _generate_measurement(rng, runs, i, rng.choice(concentrations))
        for i in range(400)
    ]
    rows += [row | {"record_pos": row["record_pos"] + 1000} for row in rows[:40]]
    unloadable_overrides = [
        {"value": math.nan},
        {"value": 1e12},
        {"pollutant_code": "p2"},
    ]
    for i, override in enumerate(unloadable_overrides):
        valid_row = rows[i] | {"run_id": f"unloadable {i}", "sensor_id": 500 + i}
        rows += [valid_row, valid_row | {"record_pos": 5000} | override]
    return rows


def _generate_quarantine(rng: Random, runs: list[dict]) -> list[dict]:
    reasons = ["accuracy"] * 6 + [*RULES, *_UNUSUAL_REJECT_REASONS]
    rows = []
    for i in range(200):
        value = _choose_mostly_valid(
            rng, [0.0, 5.0, 999.0], [999.9, -1.0, math.nan, None], 0.3
        )
        row = _generate_measurement(rng, runs, i, value) | {
            "reject_reasons": rng.choice(reasons)
        }
        null_overrides = _choose_mostly_valid(
            rng, [{}], [{"sensor_id": None}, {"measurement_id": None}], 0.2
        )
        rows.append(row | null_overrides)
    return rows


def _generate_locations(rng: Random) -> list[dict]:
    clustered_coords = [(f"48.8{i}", f"2.3{j}") for i in (0, 1, 3) for j in (0, 1, 2)]
    boundary_coords = [
        ("48.5", "1.9"),
        ("49.1", "2.9"),
        ("49.100001", "2.9"),
        ("-0.005", "-0.005"),
    ]
    coordinates = (
        [rng.choice(clustered_coords) for _ in range(15)]
        + boundary_coords
        + [(None, "2")]
    )
    return [
        builders.location(
            key, *lat_lon, indoor=_choose_mostly_valid(rng, [False], [True, None], 0.15)
        )
        for key, lat_lon in enumerate(coordinates, start=1)
    ]


def _generate_facts(rng: Random) -> list[dict]:
    sensor_profiles = [
        [15],
        [0, 0.1],
        [15, 15.1],
        [14.9, 15, 40],
        [20, 31, 45.5],
        [-3, 7],
    ]
    boundaries = [timedelta(days=days) for days in (0, 1, 7, 14)]
    rows = []
    for sensor_key in range(1, 22):
        concentrations = rng.choice(sensor_profiles)
        hours = sorted(rng.sample(range(-2, 120), 50) + rng.sample(range(120, 345), 20))
        ages = [
            timedelta(hours=hour) + rng.choice([0, 30]) * minutes(1) for hour in hours
        ]
        ages += [
            boundary + timedelta(microseconds=rng.randrange(-1, 2))
            for boundary in boundaries
        ]
        for age in ages:
            row = builders.make_fact(
                rng.choice(concentrations),
                at=_DASHBOARD_AS_OF - age,
                pollutant=_choose_mostly_valid(rng, ["P2"], ["P0", "P1"], 0.2),
                measurement_id=rng.randrange(1000),
                sensor_key=sensor_key,
                location_key=_choose_mostly_valid(
                    rng, [sensor_key], [sensor_key + 1], 0.01
                ),
                run_id=rng.choice([*_RUN_IDS, None, "unlogged"]),
            )
            rows += [row] + _choose_mostly_valid(
                rng, [[]], [[row], [row | {"pollutant_key": 9}]]
            )
    return rows


def _generate_ingestion_log(rng: Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "job_id": "earlier job",
            "executed_at": _DASHBOARD_AS_OF - rng.randrange(3) * timedelta(days=1),
            "n_inserted": rng.choice([None, 0, 5]),
            "n_rejected": rng.choice([None, 0, 0]),
            "status": "loaded",
        }
        for run_id in [*_RUN_IDS[::2], *(f"old {i}" for i in range(12))]
    ]


def _generate_quality_log(rng: Random) -> list[dict]:
    rows, created_at = [], datetime(2026, 10, 12)
    for run_id in [*_RUN_IDS[::2], *(f"old {i}" for i in range(40))]:
        created_at += rng.choice([0, 15, 22.4999, 22.5, 37.5, 600, 3000]) * minutes(1)
        n_checked = rng.choice([0, 4, 10])
        for rule in rng.sample([*RULES, "Accuracy"], 4):
            n_rejected = rng.randint(0, n_checked)
            rate = rng.choice([0.0, 50.0])
            rows.append(
                (
                    run_id,
                    rule,
                    "earlier job",
                    n_checked,
                    n_rejected,
                    rate,
                    None,
                    created_at,
                )
            )
    return rows
