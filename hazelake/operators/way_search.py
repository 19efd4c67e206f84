"""Run Dijkstra's algorithm in a single task, for a few start nodes and their surrounding edges."""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hazelake.functions.geo import EARTH_RADIUS_M

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINT_TYPE = pa.struct({"latitude": pa.float64(), "longitude": pa.float64()})
# Routes are ranked by these fields, in this order.
_ROUTE_TYPE = pa.struct(
    {
        "exposure": pa.int64(),
        "local_hour": pa.int32(),
        "length_m": pa.int64(),
        "path": pa.list_(_POINT_TYPE),
        "support": pa.int64(),
    }
)
RESULT_SCHEMA = pa.schema(
    {
        "start_node": pa.int64(),
        "reach_m": pa.float64(),
        "best": _ROUTE_TYPE,
        "n_hours": pa.int32(),
    }
)
EDGE_COLUMNS = [
    *(
        prefix + name
        for prefix in ("", "next_")
        for name in ("node", "latitude", "longitude", "block")
    ),
    "step_m",
]


def search_area(steps: pa.Table, areas: pa.Table) -> pa.Table:
    """Return the ``best`` route per start node and radius, where one exists on the edges in ``steps``."""
    graph, results = _RouteGraph(steps), []
    for area in areas.to_pylist():
        levels_by_hour = defaultdict(dict)
        for block in area["blocks"]:
            for hour, level, n_facts in block["hours"]:
                levels_by_hour[hour][block["block"]] = level, n_facts
        for start in area["starts"]:
            results += graph.answers(start["node"], start["reaches"], levels_by_hour)
    return pa.Table.from_pylist(results, RESULT_SCHEMA)


class _RouteGraph:
    """An adjacency list keyed by source node. Points are rank-encoded so paths compare as integers.

    A *vertex* is a node at specific coordinates, since segments may disagree on a junction's location.
    """

    def __init__(self, steps: pa.Table) -> None:
        rows = list(zip(*(steps[name].to_numpy().tolist() for name in EDGE_COLUMNS)))
        self._points = sorted({point for row in rows for point in (row[1:3], row[5:7])})
        self._radians = np.radians(self._points).T
        point_rank = {point: i for i, point in enumerate(self._points)}
        self._leaving, vertex_ids = defaultdict(list), {}
        for row in rows:
            src, dst = (
                vertex_ids.setdefault(vertex, len(vertex_ids))
                for vertex in (row[:3], row[4:7])
            )
            endpoints = (
                point_rank[row[1:3]],
                src,
                row[3],
                point_rank[row[5:7]],
                dst,
                row[7],
            )
            self._leaving[row[0]].append((*endpoints, row[4], row[8]))

    def answers(
        self, start_node: int, radii: list[float], levels_by_hour: dict[int, dict]
    ) -> Iterator[dict]:
        """Yield each reachable radius's best route across all hours, and how many hours have a route."""
        routes_by_radius = defaultdict(list)
        distance_cache = {}
        for hour, levels in levels_by_hour.items():
            start_edges = [
                edge
                for edge in self._leaving[start_node]
                if edge[2] in levels and edge[5] in levels
            ]
            if not start_edges:
                continue
            # If segments disagree on the start node's location, use the lowest-ranked point.
            origin, vertex = min(start_edges)[:2]
            if origin not in distance_cache:
                distance_cache[origin] = self._distances_m(origin)
            routes = list(
                self._ways(
                    start_node, origin, vertex, levels, distance_cache[origin], radii
                )
            )
            for radius in radii:
                if candidates := [
                    route for distance, route in routes if distance >= radius
                ]:
                    exposure, *rest = min(candidates)
                    routes_by_radius[radius].append((exposure, hour, *rest))
        for radius, routes in routes_by_radius.items():
            *costs, path, support = min(routes)
            best = (*costs, [self._points[point] for point in path], support)
            yield {
                "start_node": start_node,
                "reach_m": float(radius),
                "best": best,
                "n_hours": len(routes),
            }

    def _ways(
        self,
        start_node: int,
        origin: int,
        vertex: int,
        levels: dict,
        distances: list,
        radii: list,
    ) -> Iterator[tuple]:
        """Yield the lowest-exposure route to each vertex from the smallest radius up to the largest."""
        min_radius = min(radii)
        max_radius = max(radii)
        exposure_bound = math.inf
        heap = [(0, 0, 0, (origin,), math.inf, start_node, vertex)]
        visited = set()
        while heap and heap[0][0] <= exposure_bound:
            exposure, length, n_edges, path, support, node, vertex = heappop(heap)
            if vertex in visited:
                continue
            visited.add(vertex)
            distance = distances[path[-1]] if n_edges else 0
            if distance >= min_radius:
                yield distance, (exposure, length, path, support)
            if distance >= max_radius:
                exposure_bound = exposure
                continue
            for (
                _,
                _,
                block,
                next_point,
                next_vertex,
                next_block,
                next_node,
                edge_m,
            ) in self._leaving[node]:
                if (
                    next_vertex not in visited
                    and block in levels
                    and next_block in levels
                ):
                    (level, n_facts), (next_level, next_n_facts) = (
                        levels[block],
                        levels[next_block],
                    )
                    next_state = (
                        exposure + edge_m * ((level + next_level) // 2),
                        length + edge_m,
                        n_edges + 1,
                        (*path, next_point),
                        min(support, n_facts, next_n_facts),
                        next_node,
                        next_vertex,
                    )
                    heappush(heap, next_state)

    def _distances_m(self, origin: int) -> list[float]:
        lat, lon = self._radians
        lat_term = np.sin((lat - lat[origin]) / 2) ** 2
        lon_term = np.sin((lon - lon[origin]) / 2) ** 2
        haversine = lat_term + np.cos(lat[origin]) * np.cos(lat) * lon_term
        return (
            2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        ).tolist()
