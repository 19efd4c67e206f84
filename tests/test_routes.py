"""Test route recommendations against Dijkstra's algorithm and on a small hand-built network."""

import math
from collections import defaultdict
from decimal import Decimal
from heapq import heappop, heappush

import pytest

from hazelake import Scope, Snapshot, schemas
from hazelake.analytics import routes
from hazelake.config import HOUR
from hazelake.functions.geo import EARTH_RADIUS_M
from hazelake.queries.air import clean_route_recommendation
from hazelake.queries.rehearsal import DASHBOARD_SCOPE
from tests.builders import (
    AS_OF,
    MEASURED_AT,
    make_fact,
    make_df,
    location,
    make_star,
    values,
    write_snapshot,
)


def great_circle_metres(*points) -> float:
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, point) for point in points)
    ]
    return 2 * EARTH_RADIUS_M * math.asin(math.dist(*unit_vectors) / 2)


def compute_min_exposure(
    adjacency: dict, hour: int, start_node: int, reach_m: int
) -> float:
    start_edges = adjacency[hour, start_node]
    heap = [(0, start_node, start_edges[0].point)] if start_edges else []
    visited = set()
    while heap:
        exposure, node, point = heappop(heap)
        if great_circle_metres(start_edges[0].point, point) >= reach_m:
            return exposure
        if node not in visited:
            visited.add(node)
            for edge in adjacency[hour, node]:
                heappush(
                    heap,
                    (exposure + edge.step_exposure, edge.next_node, edge.next_point),
                )
    return math.inf


def test_recommendations_minimize_exposure_for_all_sample_requests(spark, data_dir):
    snapshot = Snapshot(spark, str(data_dir / "sf0.001"))
    adjacency = defaultdict(list)
    levels_df = routes.compute_block_levels(snapshot.star(), DASHBOARD_SCOPE, range(24))
    for edge in routes.compute_edge_costs(
        snapshot.read("path_segments"), levels_df, DASHBOARD_SCOPE
    ).collect():
        adjacency[edge.local_hour, edge.node].append(edge)
    requests_df = snapshot.read("route_requests")
    recommendations = clean_route_recommendation(spark, snapshot.folder).join(
        requests_df, "request_id"
    )
    recommendations = recommendations.collect()
    assert (
        len(recommendations) == requests_df.count()
        and len({row.status for row in recommendations}) == 3
    )
    for row in recommendations:
        search_args = row.start_node, row.reach_m or math.inf
        exposure_by_hour = [
            compute_min_exposure(adjacency, hour, *search_args) for hour in range(24)
        ]
        assert row.n_hours == sum(map(math.isfinite, exposure_by_hour))
        if row.n_hours:
            assert row.start_hour == exposure_by_hour.index(min(exposure_by_hour))
            assert row.exposure == pytest.approx(2 * min(exposure_by_hour) / 1e6)


def test_route_takes_low_exposure_detour_on_measured_paths_in_bounding_box(spark):
    # The start is at the southern edge of the bounding box. Only the park is within 1.5 km of it.
    coordinates = {
        "start": ("48.505", "2.305"),
        "park": ("48.515", "2.305"),
        "meadow": ("48.525", "2.305"),
        "road": ("48.505", "2.335"),
        "unmeasured": ("48.505", "2.275"),
        "outside": ("48.485", "2.305"),
    }
    levels = {"start": 10, "park": 4, "meadow": 2, "road": 40, "outside": 0}
    nodes = {
        name: (node_id, *map(Decimal, point))
        for node_id, (name, point) in enumerate(coordinates.items())
    }
    facts = [
        make_fact(level * factor, MEASURED_AT + hour_offset * HOUR, nodes[name][0])
        for name, level in levels.items()
        for hour_offset, factor in ((0, 2), (-8, 1), (-8, 1))
    ]
    star = make_star(
        spark, facts, [location(nodes[name][0], *coordinates[name]) for name in levels]
    )
    edges = [("start", "park", 1200), ("meadow", "park", 1800), ("start", "park", 5000)]
    edges += [("start", "road", 2300), ("start", "meadow", 0), ("park", "park", 1)]
    edges += [("start", "unmeasured", 1), ("start", "outside", 1)]
    segment_rows = [(0, *nodes[a], *nodes[b], length) for a, b, length in edges]
    request_rows = [
        (1, *nodes["start"], 1500),
        (2, *nodes["start"], 9000),
        (3, *nodes["start"], 0),
        (4,),
    ]
    requests_df = make_df(spark, schemas.ROUTE_REQUEST, request_rows)
    input_dfs = make_df(spark, schemas.PATH_SEGMENT, segment_rows), requests_df
    recommended_row, *other_rows = values(
        routes.recommend_routes(star, Scope(AS_OF), *input_dfs)
    )
    expected_wkt = (
        "LINESTRING (2.305000 48.505000, 2.305000 48.515000, 2.305000 48.525000)"
    )
    # Round trip at 03:00, with 1.2 km at 7 ug/m3 and 1.8 km at 3 ug/m3 each way.
    assert recommended_row == (
        1,
        "recommended",
        3,
        expected_wkt,
        6.0,
        27.6,
        4.6,
        "good",
        2,
        2,
    )
    assert [row[1] for row in other_rows] == [
        "no_measured_route",
        "invalid_request",
        "invalid_request",
    ]


def test_empty_snapshot_returns_no_routes(spark, tmp_path):
    assert clean_route_recommendation(spark, write_snapshot(tmp_path)).isEmpty()
