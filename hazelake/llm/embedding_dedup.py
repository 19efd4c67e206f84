"""Near-duplicate detection for embeddings using Euclidean p-stable locality-sensitive hashing.

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart. Each hash projects a vector onto a
Gaussian direction and quantizes the result, so nearby vectors usually share a bin (Datar, Immorlica,
Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable distributions", 2004).
Each hash table combines several bins into a bucket key. Candidate pairs are verified by exact cosine
similarity, only in the first table where they collide, so that each edge is counted once.

Exact duplicates are collapsed before the search. A large cluster of near-duplicates would still
create a hot bucket in every table, so overlapping hot buckets are merged into groups (the ``crowd``
column). These form the buckets of an extra first table, and any later bucket contained in a single
such group is skipped.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hazelake.llm import buckets
from hazelake.llm.batches import lengths_to_offsets
from hazelake.llm.buckets import BUCKET_KEY, Pairs
from hazelake.llm.components import connected_components
from hazelake.llm.hashing import hash_uint64
from hazelake.llm.staging import stage
from hazelake.llm.vectors import is_finite, deduplicate_by_id, to_matrix
from hazelake.operators.selection import join_aggregates
from hazelake.sources.scratch import Scratch, has_rows

# Expected number of unrelated vectors that collide with a given vector in each hash table.
_RANDOM_COLLISION_RATE = 0.05
_VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class HashFamily:
    """LSH family of ``tables`` hash tables, each keyed on ``projections`` bins of ``width``."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_rate: float
    ) -> "HashFamily":
        """Choose enough projections to limit random collisions and tables to meet ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = 4 * radius
        p_unrelated = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(_RANDOM_COLLISION_RATE / max(n_vectors, 1), p_unrelated)
        )
        table_recall = _collision_probability(width / radius) ** projections
        return cls(width, projections, math.ceil(math.log(miss_rate, 1 - table_recall)))

    def keys(self, vectors: pa.Array, groups: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every table, salted by group to keep groups apart."""
        normalized = _to_normalized_matrix(vectors)
        n_hashes = self.tables * self.projections
        rng = np.random.default_rng(self.seed)
        shifts = rng.random(n_hashes)
        multipliers = rng.integers(2**64, size=self.projections, dtype=np.uint64)
        # Sample directions last and row by row so they don't depend on the batch's max dimension.
        directions = rng.standard_normal((normalized.shape[1], n_hashes)) / self.width
        keys = np.empty((len(normalized), self.tables), np.uint64)
        for start in range(0, len(normalized), _VECTORS_PER_BATCH):
            chunk = slice(start, start + _VECTORS_PER_BATCH)
            bins = (
                np.floor(normalized[chunk] @ directions + shifts)
                .astype(np.int64)
                .view(np.uint64)
            )
            keys[chunk] = bins.reshape(-1, self.tables, self.projections) @ multipliers
        keys = hash_uint64(keys ^ groups.to_numpy().view(np.uint64)[:, None], self.seed)
        offsets = lengths_to_offsets(np.full(len(normalized), self.tables))
        return pa.ListArray.from_arrays(offsets, keys.astype(np.int32).ravel())


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_size: int = 512,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` per id.

    Two vectors are linked only if their double-precision cosine similarity is at least
    ``min_cosine`` and they have the same value in the ``within`` column. The false negative rate is
    ``miss_rate`` for pairs at the threshold, regardless of input size. It is much lower for more
    similar pairs and zero for exact duplicates.

    A vector gets no links if it is null, empty or zero, has a null or non-finite element, or its
    ``within`` value is null. Shorter vectors are zero-padded. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest row. Other columns are ignored, and empty
    input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    group_key = col(within) if within else lit(0)
    vectors_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        when(group_key.isNotNull(), xxhash64(group_key)).alias("group"),
        col(vector_column).alias("vector"),
    )
    is_valid = col("group").isNotNull() & is_finite(col("vector"))
    is_valid &= exists("vector", lambda x: x != 0)
    digest = struct(
        *(xxhash64(lit(salt), "group", "vector").alias(salt) for salt in "ab")
    )

    with Scratch(embeddings.sparkSession) as scratch:
        vectors_df = stage(
            deduplicate_by_id(vectors_df).withColumn("digest", when(is_valid, digest)),
            scratch,
        )
        by_vector = vectors_df.filter(col("digest").isNotNull()).groupBy(
            "digest", "group", "vector"
        )
        distinct_df = stage(
            by_vector.agg(F.min("id").alias("id"), count("*").alias("copies")), scratch
        )
        max_group_size = (
            distinct_df.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        family = HashFamily.sized_for(max_group_size or 0, min_cosine, miss_rate)
        forest_df = _link_similar_vectors(
            distinct_df, family, min_cosine, block_size, scratch
        )

        components_df = connected_components(
            forest_df.selectExpr("id AS a", "root AS b"), scratch
        )
        degrees_df = forest_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        clusters_df = distinct_df.join(
            degrees_df.join(components_df, "id"), "id", "left"
        ).select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        component_id = coalesce("component_id", "id")
        result_df = vectors_df.join(clusters_df, "digest", "left").select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (col("id") == component_id).alias("kept"),
        )
        return stage(result_df)


def _link_similar_vectors(
    distinct_df: DataFrame,
    family: HashFamily,
    min_cosine: float,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Link similar vectors, bucketing ids first so vectors are shuffled only to shared buckets."""

    def compute_keys(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        return family.keys(vectors, groups)

    keys = arrow_udf(compute_keys, "array<int>")("vector", "group")
    hashed_df = stage(distinct_df.drop("digest").withColumn("keys", keys), scratch)
    members_df = hashed_df.select("id", posexplode("keys").alias(*BUCKET_KEY))
    hot_groups_df = stage(_group_hot_buckets(members_df, block_size, scratch), scratch)
    hot_group = coalesce("crowd", F.hash("id"))
    hashed_df = hashed_df.join(hot_groups_df, "id", "left").withColumn(
        "keys", array_prepend("keys", hot_group)
    )
    if has_rows(hot_groups_df):
        hashed_df = stage(hashed_df, scratch)

    members_df = hashed_df.select(
        "id", hot_group.alias("crowd"), posexplode("keys").alias(*BUCKET_KEY)
    )
    has_new_pairs = expr("count(*) > 1 AND (table = 0 OR min(crowd) < max(crowd))")
    tiles_df = (
        buckets.assign_tiles(members_df, block_size, has_new_pairs)
        .join(hashed_df, "id")
        .drop("crowd")
    )
    return stage(
        buckets.link_within_tiles(
            tiles_df, partial(_make_cosine_filter, min_cosine=min_cosine)
        ),
        scratch,
    )


def _group_hot_buckets(
    members_df: DataFrame, block_size: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``id`` in a hot bucket a ``crowd``: the largest bucket within two hops."""
    sizes_df = members_df.groupBy(*BUCKET_KEY).count().filter(col("count") > block_size)
    largest_df = stage(
        sizes_df.select(*BUCKET_KEY, struct("count", *BUCKET_KEY).alias("fullest")),
        scratch,
    )
    hot_members_df = stage(
        members_df.join(largest_df, list(BUCKET_KEY), "left_semi"), scratch
    )
    for join_keys, group_keys in (
        (BUCKET_KEY, ["id"]),
        (["id"], BUCKET_KEY),
        (BUCKET_KEY, ["id"]),
    ):
        candidates_df = join_aggregates(hot_members_df, largest_df, join_keys)
        largest_df = candidates_df.groupBy(*group_keys).agg(
            F.max("fullest").alias("fullest")
        )
    return largest_df.select("id", F.hash("fullest").alias("crowd"))


def _make_cosine_filter(
    rows: pa.RecordBatch, min_cosine: float
) -> Callable[[np.ndarray, np.ndarray], Pairs]:
    normalized = _to_normalized_matrix(rows["vector"])
    keys = to_matrix(rows["keys"], np.int32).T.copy()
    table = rows["table"].to_numpy()
    group = rows["group"].to_numpy()

    def filter_pairs(a: np.ndarray, b: np.ndarray) -> Pairs:
        for prior_table in range(table[a].max(initial=0)):
            is_new = (keys[prior_table][a] != keys[prior_table][b]) | (
                table[a] <= prior_table
            )
            a, b = a[is_new], b[is_new]
        is_match = (_compute_cosines(normalized, a, b) >= min_cosine) & (
            group[a] == group[b]
        )
        return a[is_match], b[is_match]

    return filter_pairs


def _compute_cosines(
    normalized: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each pair's cosine similarity, using one matrix product if the pairs are dense."""
    if len(a) and np.ptp(a) * np.ptp(b) < 8 * len(a):
        block = normalized[a.min() : a.max() + 1] @ normalized[b.min() : b.max() + 1].T
        return block[a - a.min(), b - b.min()]
    starts = range(0, len(a) + 1, _VECTORS_PER_BATCH)
    chunks = [slice(start, start + _VECTORS_PER_BATCH) for start in starts]
    return np.concatenate(
        [
            np.einsum("ij,ij->i", normalized[a[chunk]], normalized[b[chunk]])
            for chunk in chunks
        ]
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin, given ``ratio`` = width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction
