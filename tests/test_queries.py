"""Test that every query with a reference SQL statement matches DuckDB's result for it."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazelake.queries import air, audits, ingestion, loading, quality, sensors, streams
from hazelake.queries.sql import has_sql_statement, statement
from tests.builders import write_snapshot
from tests.comparison import assert_same_rows, connect_duckdb

QUERIES = {
    name: query
    for module in (ingestion, quality, loading, streams, air, sensors, audits)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql_statement(name)
}

# Spark and the library choose different plans when tables are too large to broadcast.
NO_BROADCAST_MODE = "unbroadcast"


@pytest.fixture(
    scope="module", params=["sample", "hostile", NO_BROADCAST_MODE, "empty"]
)
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def snapshot(case, data_dir, hostile_dir, tmp_path_factory) -> str:
    if case == "empty":
        return write_snapshot(tmp_path_factory.mktemp("empty"))
    return str(data_dir / "sf0.001") if case == "sample" else hostile_dir


@pytest.fixture(scope="module")
def results(request, spark, case, snapshot):
    """Yield a future per selected query. Small queries mostly wait, so they run concurrently."""
    session = spark.newSession()
    if case == NO_BROADCAST_MODE:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            name: pool.submit(lambda query: query(session, snapshot).toArrow(), query)
            for name, query in QUERIES.items()
            if f"test_query_equals_its_sql[{case}-{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(snapshot):
    return connect_duckdb(snapshot)


@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_its_sql(name, case, results, database):
    actual = results[name].result()
    expected = database.sql(statement(name))
    assert actual.column_names == expected.columns
    assert len(actual) or case == "empty"
    assert_same_rows((row.values() for row in actual.to_pylist()), expected.fetchall())


@pytest.mark.parametrize("on_sample", [True, False], ids=["sample", "hostile"])
@pytest.mark.parametrize(
    "query, expected",
    [
        (loading.dim_sensor_load, "sensors_after_load"),
        (loading.dim_location_load, "locations_after_load"),
    ],
)
def test_dimension_load_matches_sql_except_new_surrogate_keys(
    spark, data_dir, hostile_dir, on_sample, query, expected
):
    snapshot_dir = str(data_dir / "sf0.001") if on_sample else hostile_dir
    rows = query(spark, snapshot_dir).collect()
    masked_rows = [(row[0], None if row.is_new else row[1], *row[2:]) for row in rows]
    assert_same_rows(
        masked_rows, connect_duckdb(snapshot_dir).sql(statement(expected)).fetchall()
    )
    existing_keys, new_keys = (
        [row[1] for row in rows if row.is_new == flag] for flag in (False, True)
    )
    assert len(set(new_keys)) == len(new_keys) > 0
    assert min(new_keys) > max(existing_keys)
