"""Test connected components and candidate pair generation within buckets."""

from random import Random

import pytest

from hazelake.llm import buckets
from hazelake.llm.components import connected_components
from hazelake.session import session_settings
from tests.builders import make_df, values
from tests.llm.corpus import compute_connected_components

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}


@pytest.mark.parametrize(
    "links_per_task", [100_000, 150], ids=["one pass", "many passes"]
)
def test_connected_components_match_reference(spark, scratch, links_per_task):
    rng = Random(1)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(2**62, -node) for node in range(1, 300)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)
    ]
    edges = [
        (a, b)
        for a, b in chain_edges + star_edges + random_edges + chain_edges[:5]
        if a != b
    ]
    edges_df = make_df(spark, "a long, b long", [*edges, (5000, 5000), (5001, None)])
    with session_settings(spark, SMALL_BATCH_CONF):
        actual = values(connected_components(edges_df, scratch, links_per_task))
    assert actual == sorted(
        compute_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_compares_each_bucket_pair_once_in_bounded_tiles(spark):
    bucket_sizes = {(0, 7): 300, (1, 7): 21, (1, 8): 2, (1, 9): 1}
    row_buckets = [bucket for bucket, size in bucket_sizes.items() for _ in range(size)]
    rows = [(*bucket, i, 1) for i, bucket in enumerate(row_buckets)]
    tiles_df = buckets.assign_tiles(
        make_df(spark, "table int, key long, id long, copies long", rows), 20
    )
    tile_sizes_df = tiles_df.groupBy("table", "key", "low_block", "high_block").count()
    assert max(values(tile_sizes_df, "count")) < 70
    with session_settings(spark, SMALL_BATCH_CONF):
        forest_df = buckets.link_within_tiles(
            tiles_df, lambda _rows: lambda a, b: (a, b)
        )
        degrees = values(forest_df.groupBy("id").sum("n_links"))
    assert degrees == [
        (i, bucket_sizes[bucket] - 1)
        for i, bucket in enumerate(row_buckets)
        if bucket_sizes[bucket] > 1
    ]
