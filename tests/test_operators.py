"""Test the generic operators against brute-force implementations in plain Python."""

import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random

import pytest

from hazelake.functions.geo import EARTH_RADIUS_M
from hazelake.operators import id_sets, selection, timelines
from hazelake.operators.components import label_connected_components
from hazelake.operators.medians import compute_exact_medians
from hazelake.operators.nearest import join_nearest_points
from tests.builders import AS_OF, make_df, minutes, values

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
POINT_SCHEMA = "latitude decimal(9,6), longitude decimal(9,6)"


@pytest.fixture
def random() -> Random:
    return Random(7)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


@pytest.mark.parametrize(
    "max_broadcast", [1000, 0], ids=["ids broadcast", "bitmaps joined"]
)
def test_existing_ids_match_set_intersection(spark, random, monkeypatch, max_broadcast):
    monkeypatch.setattr(id_sets, "_MAX_BROADCAST_IDS", max_broadcast)
    batch_ids, history_ids = (
        random.choices(range(-300, 300), k=400) + EXTREME_IDS for _ in range(2)
    )
    dfs = (
        make_df(spark, "id long", zip([*ids, None])) for ids in (batch_ids, history_ids)
    )
    assert values(id_sets.find_existing_ids(*dfs, "id"), "id") == sorted(
        set(batch_ids) & set(history_ids)
    )


def test_sparse_ids_are_covered_by_bounded_number_of_ranges(spark, random):
    ids = [random.getrandbits(64) - 2**63 for _ in range(6000)]
    ranges, n_ids = id_sets.compute_id_ranges(make_df(spark, "id long", zip(ids)), "id")
    assert n_ids == len(ids) and len(ranges) == 16
    assert all(any(lower <= id_ <= upper for lower, upper in ranges) for id_ in ids)


def test_counts_and_finds_duplicates(spark, scratch, random):
    keys = [(random.choice("ab"), random.randrange(-9000, 9000)) for _ in range(2000)]
    keys += [("a", id_) for id_ in EXTREME_IDS * 2] + [("b", 5)] * 1000
    df = make_df(spark, "kind string, id long", keys)
    key_cols = ["kind", "id"]
    duplicate_counts = values(
        id_sets.count_duplicates_per_block(df, key_cols), "n_surplus"
    )
    assert sum(duplicate_counts) == len(keys) - len(set(keys))
    candidate_counts = Counter(
        values(id_sets.find_duplicate_candidates(df, key_cols, scratch))
    )
    assert all(candidate_counts[key] == n for key, n in Counter(keys).items() if n > 1)
    assert len(candidate_counts) < len(set(keys)) / 2


def test_first_and_last_per_key_return_entire_rows(spark):
    rows = [(1, 2, "late"), (1, 1, None), (None, 1, "only")]
    df = make_df(spark, "key int, place int, note string", rows)
    assert values(selection.first_per_key(df, ["key"], ["place"])) == [rows[1], rows[2]]
    assert values(selection.last_per_key(df, ["key"], ["place"])) == [rows[0], rows[2]]


def test_row_numbers_are_unique_and_independent_of_partitioning(spark):
    def collect_numbered_rows(n_partitions):
        df = spark.range(20_000).repartition(n_partitions)
        return values(df.withColumn("number", selection.unique_row_number("id")))

    baseline = collect_numbered_rows(1)
    row_numbers = {number for _, number in baseline}
    assert (
        baseline == collect_numbered_rows(7)
        and len(row_numbers) == len(baseline)
        and min(row_numbers) > 0
    )


def test_medians_are_exact(spark, random):
    samplers = [
        lambda: Decimal(random.randrange(3)),
        lambda: Decimal(random.randrange(-(10**15), 10**15)).scaleb(-6),
        lambda: 12 + Decimal(random.randrange(100)).scaleb(-6),
    ]
    rows = [
        (f"{i} {size}", sampler())
        for i, sampler in enumerate(samplers)
        for size in (1, 2, 3, 4, 50, 501)
        for _ in range(size)
    ]
    medians_df = compute_exact_medians(
        make_df(spark, "key string, x decimal(18,6)", rows), ["key"], "x"
    )
    expected = [
        (key, len(group), sum(group), float(statistics.median(group)))
        for key, group in group_by_key(rows).items()
    ]
    assert values(medians_df) == sorted(expected)


def test_connected_components_handle_long_chains(spark, scratch, random):
    chain_edges = list(pairwise(range(300)))
    hub_edges = [(300, leaf) for leaf in range(300, 500)]
    sparse_edges = [
        (random.randrange(500, 900), random.randrange(500, 900)) for _ in range(200)
    ]
    edges = chain_edges + hub_edges + sparse_edges + sparse_edges[:20]
    component_by_node = {node: {node} for node in range(950)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_df = make_df(spark, "node long", zip(component_by_node))
    labelled_df = label_connected_components(
        nodes_df, make_df(spark, "a long, b long", edges), scratch
    )
    actual = group_by_key(values(labelled_df, "component", "node"))
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, component_by_node.values())
    )


def haversine_metres(a, b) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = math.sin((lat_b - lat_a) / 2) ** 2 + lon_term
    return math.floor(2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine)) + 0.5)


def generate_nearby_points(random, n, latitude, longitude, max_offset) -> set:
    def jitter(centre):
        return round(Decimal(centre + random.uniform(-max_offset, max_offset)), 6)

    return {(jitter(latitude), jitter(longitude)) for _ in range(n)}


def test_nearest_point_is_exact_for_dense_and_distant_points(spark, scratch, random):
    # The dense cluster is only a few metres wide, so most distances to its points are tied.
    dense = (48.85, 2.35, 0.00003)
    city = (48.8, 2.4, 0.3)
    pole = (89, 0, 1)
    targets = set().union(
        *(
            generate_nearby_points(random, 150, *area)
            for area in (dense, city, pole, (0, -179, 1))
        )
    )
    origin_areas = (dense, city, pole, (0, 179, 1), (-45, -100, 40))
    origins = set().union(
        *(generate_nearby_points(random, 25, *area) for area in origin_areas)
    )
    matched_df = join_nearest_points(
        make_df(spark, POINT_SCHEMA, origins),
        make_df(spark, POINT_SCHEMA, targets),
        scratch,
    )
    actual = values(
        matched_df,
        "latitude",
        "longitude",
        "distance_m",
        "nearest.latitude",
        "nearest.longitude",
    )
    assert actual == sorted(
        (
            *origin,
            *min((haversine_metres(origin, target), *target) for target in targets),
        )
        for origin in origins
    )


def test_nearest_point_is_null_without_targets(spark, scratch):
    origins_df = make_df(spark, POINT_SCHEMA, [(Decimal(1), Decimal(2))])
    matched_df = join_nearest_points(
        origins_df, make_df(spark, POINT_SCHEMA, []), scratch
    )
    assert values(matched_df, "distance_m", "nearest") == [(None, None)]


def test_finds_interior_and_trailing_gaps(spark, random):
    rows = [
        (random.randrange(4), AS_OF - minutes(random.randrange(-5, 900)))
        for _ in range(400)
    ]
    series_df = make_df(spark, "key int, at timestamp_ntz", rows)
    gaps_df = timelines.find_gaps(
        series_df, ["key"], "at", minutes(7), until=AS_OF + minutes(9)
    )
    assert values(gaps_df) == [
        (key, start, end)
        for key, timestamps in sorted(group_by_key(rows).items())
        for start, end in pairwise([*sorted(timestamps), None])
        if (end or AS_OF + minutes(9)) - start > minutes(7)
    ]


def test_constant_streaks_span_time_buckets(spark, random):
    rows = [
        (key, AS_OF + minutes(offset), int(random.random() < 0.1 * (key + 1)))
        for key in range(5)
        for offset in sorted(random.sample(range(900), 300))
    ]
    expected = []
    for (key, value), streak in groupby(rows, key=lambda row: (row[0], row[2])):
        timestamps = [ts for _, ts, _ in streak]
        if timestamps[-1] - timestamps[0] >= minutes(20):
            expected.append(
                (key, value, timestamps[0], timestamps[-1], len(timestamps))
            )
    series_df = make_df(spark, "key int, at timestamp_ntz, x int", rows)
    streaks_df = timelines.find_constant_streaks(
        series_df, ["key"], "at", "x", minutes(20)
    )
    assert values(streaks_df) == sorted(expected)


def test_nearest_value_breaks_ties_by_earlier_time_then_larger_value(spark, random):
    def random_key_and_timestamp():
        return random.randrange(3), AS_OF + minutes(random.randrange(1500))

    probe_rows = [(*random_key_and_timestamp(), None) for _ in range(1500)]
    candidate_rows = [
        (*random_key_and_timestamp(), random.randrange(9)) for _ in range(600)
    ]
    expected = set()
    for key, ts, _ in probe_rows:
        distance, nearest_ts, negated_value = min(
            (abs(t - ts), t, -x) for k, t, x in candidate_rows if k == key
        )
        if distance <= minutes(5):
            expected.add((key, ts, nearest_ts, -negated_value))
    events_df = make_df(
        spark, "key int, time timestamp_ntz, x int", probe_rows + candidate_rows
    )
    nearest_df = timelines.find_nearest_values(
        events_df, ["key"], "time", "x", minutes(5)
    )
    assert values(nearest_df) == sorted(expected)
