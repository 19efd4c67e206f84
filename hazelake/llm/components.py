"""Connected components, using union-find within tasks and graph contraction across tasks.

In each pass, a task runs union-find on a bounded subset of the edges and assigns a root to each
local component. Only ids assigned several roots can merge components further, so the next pass
runs on the edges between those roots. Roots are chosen by a hash that is reseeded in every pass,
which shrinks even a long chain by a constant factor. Duplicate clusters have a small diameter and
converge in a few passes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from hazelake.llm.hashing import hash_uint64
from hazelake.llm.staging import stage
from hazelake.operators.selection import join_aggregates
from hazelake.sources.scratch import Scratch


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each ``id`` connected to another with ``component_id``, its component's smallest id.

    ``edges_df`` has the 64-bit columns ``a`` and ``b``. Edge direction, duplicates, self-loops and
    nulls are ignored. The result reads from tables staged in ``scratch``.
    """
    labels_df = _label_components(edges_df, scratch, edges_per_task, seed=0)
    min_ids_df = labels_df.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_aggregates(labels_df, min_ids_df, ["root"]).select("id", "component_id")


def union_in_place(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union edges ``(a, b)`` into ``roots``, which maps each index to the lowest in its component."""
    while len(a):
        a, b = roots[a], roots[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int, seed: int
) -> DataFrame:
    """Label each connected ``id`` with a ``root`` shared by its entire component."""
    pairs_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    # Co-locate the edges of each id, as far as they fit in one task.
    pairs_df = stage(pairs_df.hint("rebalance", "a").sortWithinPartitions("a"), scratch)
    n_tasks = max(math.ceil(pairs_df.count() / edges_per_task), 1)
    find_roots = partial(_find_local_roots, limit=edges_per_task, seed=seed)
    local_roots_df = stage(
        pairs_df.coalesce(n_tasks).mapInArrow(find_roots, "id long, root long"), scratch
    )
    if n_tasks == 1:
        return local_roots_df

    leader = min_by("root", xxhash64(lit(seed), "root"))
    leaders_df = local_roots_df.groupBy("id").agg(leader.alias("leader"))
    root_edges_df = join_aggregates(local_roots_df, leaders_df, ["id"]).selectExpr(
        "root AS a", "leader AS b"
    )
    leader_roots_df = _label_components(
        root_edges_df, scratch, edges_per_task, seed + 1
    ).toDF("leader", "root")
    resolved_df = join_aggregates(leaders_df, leader_roots_df, ["leader"], "left")
    return stage(
        resolved_df.select("id", coalesce("root", "leader").alias("root")), scratch
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], limit: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield _find_roots(pa.concat_batches(buffered), seed)
            buffered = []
    if buffered:
        yield _find_roots(pa.concat_batches(buffered), seed)


def _find_roots(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = hash_uint64(endpoints.view(np.uint64), seed)
    _, unique_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(unique_indices))
    union_in_place(roots, *np.split(inverse_indices, 2))
    return pa.record_batch(
        {"id": endpoints[unique_indices], "root": endpoints[unique_indices[roots]]}
    )
