"""Test parsing of response bodies into measurements. The malformed bodies are synthetic."""

from datetime import date

from hazelake.operators.decoding import (
    decode,
    explode_readings,
    summarize_scan_outcomes,
)
from hazelake.operators.normalize import normalize
from tests.builders import MEASURED_AT, make_feed, make_df, make_reading, values

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>[]</html>",
    '{"id": 1}',
    '[{"id": 1}, {"id"',
    '[{"id": 1}] and more',
    '[{"id": 1}], [{"id": 2}]',
    '[{"id": 1}], "count": 1',
    '[{"id": 1}]]',
    '[{"id":1}]],"x":[',
    '[{"id":1}]],"x":[[]',
    '[{"id":1}]],"complete":true}',
    '[{"id":1}],[{"timestamp":"seal"}]]}',
    '[{"id": 1},]',
    "[{'id': 1}]",
    "[null]",
    "[1]",
    "[[]]",
    '[{"id": "1"}]',
    '[{"id": 1.5}]',
    '[{"id": 9223372036854775808}]',
    '[{"sensor": 5}]',
    '[{"sensor": ""}]',
    '[{"sensor": []}]',
    '[{"sensordatavalues": [1]}]',
    '[{"sensordatavalues": {"id": 1}}]',
    '[{"sensordatavalues": [{"value": NaN}]}]',
    '[{"sensordatavalues": [{"value": 01.5}]}]',
    '[{"sensordatavalues": [{"value": 1.5.2}]}]',
    '[{"sensordatavalues": [{"value": [1]}]}]',
    '[{"location": {"latitude": {"degrees": 48}}}]',
    '[{"timestamp": "[text]", "location": {"country": ["[FR]"]}}]',
]


def decode_bodies(spark, *bodies):
    return decode(
        make_df(spark, "run_id string, body string", [(repr(b), b) for b in bodies])
    )


def test_malformed_response_fails_without_partial_results(spark):
    responses_df = decode_bodies(spark, *MALFORMED_BODIES)
    assert (
        values(
            summarize_scan_outcomes(responses_df).filter("status != 'failed'"), "run_id"
        )
        == []
    )
    assert explode_readings(responses_df).isEmpty()


def test_empty_response_is_not_treated_as_malformed(spark):
    responses_df = decode_bodies(
        spark, "[]", " \r\n[\n]\n", '[{}, {"unused": {"value": [1]}}]'
    )
    outcomes = values(summarize_scan_outcomes(responses_df), "status", "n_readings")
    assert outcomes == [("empty", 0), ("empty", 0), ("read", 2)]


def test_parses_json_like_strings_alongside_nested_unknown_fields(spark):
    entries = r'[{"id":1,"value_type":"P2","value":"[n/a]"},{"value":"\u007b"},{"value":"\"["}]'
    unknown_field = f'{{"name":["a"],"deep":{2000 * "["}{2000 * "1"}{2000 * "]"}}}'
    responses_df = decode_bodies(
        spark, f'[{{"id":1,"extra":{unknown_field},"sensordatavalues":{entries}}}]'
    )
    assert values(explode_readings(responses_df), "sensordatavalues.value") == [
        ["[n/a]", "{", '"[']
    ]


def test_values_preserve_literal_text(spark):
    literals = ["12.50", "1E+2", "-0", "-0.0", "7", "true", "1" * 30, "1" * 3000]
    strings = {
        r'"a\":1.50"': 'a":1.50',
        '":1.50"': ":1.50",
        r'"é"': "é",
        '"[1]"': "[1]",
    }
    entries = ", ".join(f'{{"value" : {value}}}' for value in [*literals, *strings])
    readings_df = explode_readings(
        decode_bodies(spark, f'[{{"id": -0, "sensordatavalues": [{entries}]}}]')
    )
    assert values(readings_df, "id", "sensordatavalues.value") == [
        (0, [*literals, *strings.values()])
    ]


def test_normalize_keeps_only_pollutants_and_preserves_positions(spark):
    entries = [
        (1, "temperature", "21.5"),
        (2, "P1", "20"),
        (3, "p2", "1"),
        (4, "P2", " 10 "),
    ]
    measurements_df = normalize(
        make_feed(spark, make_reading(), make_reading(*entries))
    )
    assert values(measurements_df, "record_pos", "value_pos", "raw_value", "value") == [
        (1, 1, "20", 20.0),
        (1, 3, " 10 ", 10.0),
    ]
    time_fields = set(values(measurements_df, "ts_utc", "local_date", "local_hour"))
    assert time_fields == {(MEASURED_AT, date(2026, 7, 7), 11)}


def test_missing_parent_structs_produce_nulls(spark):
    minimal_reading = {"sensordatavalues": [None, {"value_type": "P0"}]}
    (row,) = normalize(make_feed(spark, minimal_reading, {})).collect()
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == dict(
        run_id="run", record_pos=0, value_pos=1, indoor=False, pollutant_code="P0"
    )
