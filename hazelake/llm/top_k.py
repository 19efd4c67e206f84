"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Candidates are partitioned into shards and queries into blocks, and each task searches one shard for
one block. It sorts the shard along every dimension and scans the sorted lists best-first (Fagin,
Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003). The values scanned so far
give lower and upper bounds on each candidate's score. A query terminates once no other candidate's
upper bound reaches the lower bounds of its top k, and exact scores are computed for those k only.
Spark then merges the per-shard results.

Scans terminate much earlier when a few dimensions dominate the score than when all contribute
equally.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from hazelake.llm.staging import stage
from hazelake.llm.vectors import is_finite, deduplicate_by_id, to_matrix
from hazelake.session import get_shuffle_partitions

# Scan depths, as fractions of the list length, at which the score bounds are updated.
_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
_BOUNDS_PER_BATCH = 1 << 20
# Inner products of vectors below this squared norm cannot overflow a 64-bit integer.
_MAX_SQUARED_LENGTH = 9e18
_HITS_SCHEMA = "query_id long, id long, score long"


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its scores could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )
    return when(is_finite(vector) & in_range, transform(scaled, lambda x: floor(x)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the inner product of the quantised vectors, and ties go to the smaller id. A query
    never matches its own id, and returns all candidates if there are fewer than ``k``. Each task
    holds about ``block_size`` queries and as many candidates.

    Rows with a null id or a vector that :func:`quantise` rejects are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other
    columns are ignored, and empty input on either side returns no rows.
    """
    spark = candidates.sparkSession

    def prepare_vectors(df: DataFrame) -> DataFrame:
        vector = quantise(col(vector_column), scale).alias("vector")
        deduped_df = deduplicate_by_id(
            df.select(col(id_column).cast("long").alias("id"), vector)
        )
        return stage(deduped_df.filter(col("vector").isNotNull()))

    queries, candidates = prepare_vectors(queries), prepare_vectors(candidates)
    n_blocks, n_shards = (df.count() // block_size + 1 for df in (queries, candidates))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        tiled = df.withColumn(bucket_col, pmod(F.hash("id"), lit(n_buckets)))
        tiled = tiled.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return tiled.repartition(
            get_shuffle_partitions(spark), "block", "shard"
        ).groupBy("block", "shard")

    tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k), _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


def search_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (scan depth, query indexes, top-``k`` candidate indexes) as queries terminate.

    Ties go to the candidate with the lower index. Requires at least ``k`` candidates.
    """
    n = len(candidates)
    # Use float64 for speed while it is exact (below 2 ** 53), otherwise Python integers.
    score_bound = (
        np.abs(queries).sum(axis=1).max().item() * np.abs(candidates).max().item()
    )
    dtype = np.float64 if (score_bound + 1) * n < 2**53 else object
    # A negative weight scans its dimension in reverse order, as a list of negated values.
    weights = np.hstack([queries, -queries]).clip(min=0).astype(dtype) * n
    values = np.hstack([candidates, -candidates])
    order = np.argsort(-values, axis=0)
    sorted_values = np.take_along_axis(values, order, axis=0).astype(dtype)
    # Scores are scaled by n, so adding a tie-breaker below n cannot reorder distinct scores.
    tie_break = np.arange(n)[::-1].astype(dtype)

    min_values = np.tile(sorted_values[-1], (n, 1))
    active, prev_depth = np.arange(len(queries)), 0
    for depth in sorted({math.ceil(fraction * n) for fraction in _DEPTH_FRACTIONS}):
        np.put_along_axis(
            min_values, order[prev_depth:depth], sorted_values[prev_depth:depth], axis=0
        )
        max_values = np.maximum(min_values, sorted_values[depth - 1])
        prev_depth = depth
        unfinished = []
        for batch in np.array_split(
            active, math.ceil(len(active) * n / _BOUNDS_PER_BATCH)
        ):
            lower = weights[batch] @ min_values.T + tie_break
            upper = weights[batch] @ max_values.T + tie_break
            is_viable = upper >= np.partition(lower, n - k, axis=1)[:, [n - k]]
            is_finished = is_viable.sum(axis=1) == k
            query_idx, candidate_idx = np.nonzero(is_viable[is_finished])
            yield depth, batch[is_finished][query_idx], candidate_idx
            unfinished.append(batch[~is_finished])
        if not len(active := np.concatenate(unfinished)):
            return


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return pa.table(
            dict.fromkeys(("query_id", "id", "score"), pa.array([], pa.int64()))
        )
    shard = shard.sort_by("id")
    vectors = pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
    queries, candidates = np.split(to_matrix(vectors, np.int64), [len(block)])
    # Fetch k + 1 results, since a query may match itself and self-matches are filtered out.
    _, *index_batches = zip(
        *search_top_k(queries, candidates, min(k + 1, len(candidates)))
    )
    query_idx, candidate_idx = map(np.concatenate, index_batches)
    query_ids = block["id"].to_numpy()[query_idx]
    ids = shard["id"].to_numpy()[candidate_idx]
    scores = sum(
        q[query_idx] * c[candidate_idx] for q, c in zip(queries.T, candidates.T)
    )
    return pa.table({"query_id": query_ids, "id": ids, "score": scores}).filter(
        query_ids != ids
    )
