"""Test exact top-k search against brute-force scoring of all candidates."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazelake.llm import queries, top_k
from hazelake.llm.statements import TOP_NEIGHBOURS_SQL
from tests.builders import make_df, values
from tests.comparison import connect_duckdb
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def test_sample_matches_reference_sql(spark, sample):
    expected = sorted(connect_duckdb(sample).sql(TOP_NEIGHBOURS_SQL).fetchall())
    assert values(queries.top_neighbours(spark, sample)) == expected != []


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(1, 6),
    st.sampled_from([2, 99, 10**9]),
)
def test_top_k_matches_brute_force(seed, n_candidates, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    k = min(5, n_candidates)
    query_vectors, candidates = (
        rng.integers(-max_abs, max_abs, (n_rows, n_dims))
        for n_rows in (4, n_candidates)
    )
    actual = [
        pair
        for _, *indexes in top_k.search_top_k(query_vectors, candidates, k)
        for pair in zip(*indexes)
    ]
    expected = np.argsort(-query_vectors @ candidates.T, axis=1, kind="stable")[:, :k]
    assert sorted(actual) == sorted(
        (query, neighbour) for query in range(4) for neighbour in expected[query]
    )


def test_search_stops_early_when_top_k_is_well_separated():
    candidates = np.random.default_rng(0).integers(10, size=(6400, 4))
    candidates[:3] += 1000
    ((depth, _, neighbours),) = top_k.search_top_k(
        np.ones((1, 4), np.int64), candidates, 3
    )
    assert (depth, list(neighbours)) == (100, [0, 1, 2])


def test_breaks_ties_across_shards_by_smallest_id(spark):
    vectors = np.random.default_rng(1).integers(-1, 2, (90, 3))
    embeddings_df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        [(n, list(map(float, v))) for n, v in enumerate(vectors)],
    )
    scores = vectors @ vectors.T * 1024**2
    expected = [
        (query, rank, neighbour, scores[query, neighbour])
        for query in range(90)
        for rank, neighbour in enumerate(
            sorted(set(range(90)) - {query}, key=lambda n: (-scores[query, n], n))[:4],
            1,
        )
    ]
    assert (
        values(top_k.search(embeddings_df, embeddings_df, k=4, block_size=16))
        == expected
    )


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [3e38]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (10, [1.0, -0.0001]),
        (10, [1.0, -0.0001]),
    ]
    embeddings_df = with_clashing_columns(
        make_df(spark, EMBEDDING_SCHEMA, [*rows, (11, [0.5, 1.0, 9.0]), (12, [])])
    )
    neighbours_df = top_k.search(embeddings_df.filter("vec_id <= 10"), embeddings_df)
    assert values(neighbours_df) == [(10, 1, 11, 1024 * 512 - 1024), (10, 2, 12, 0)]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_df = make_df(spark, EMBEDDING_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, EMBEDDING_SCHEMA, [])
    assert all(
        top_k.search(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )
