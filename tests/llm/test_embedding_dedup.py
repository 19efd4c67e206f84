"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazelake.llm import queries
from hazelake.llm.embedding_dedup import HashFamily, find_near_duplicates
from tests.builders import make_df, values
from tests.llm.corpus import (
    compute_connected_components,
    read_stored_rows,
    with_clashing_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = compute_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (id_, degree, components[id_], components[id_] == id_)
        for id_, degree in zip(ids, adjacency.sum(1))
    )


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample, tmp_path
):
    rows = read_stored_rows(sample, "embeddings", "vec_id", "embedding", "label")
    noise = np.random.default_rng(0).normal(1, 0.2, (100, len(rows[0][1])))
    rows += [
        (-i, list(row[1] * scale), row[2])
        for i, (row, scale) in enumerate(zip(rows, noise), 1)
    ]
    make_df(spark, EMBEDDING_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = brute_force_dedup(rows)
    assert any(n_links for _, n_links, *_ in expected)
    assert values(queries.embedding_duplicates(spark, str(tmp_path))) == expected


def test_dense_cluster_near_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + rng.normal(0, 0.12, (150, 16))
    vectors = np.vstack(
        [cluster, cluster[:20], 3 * cluster[:5], rng.normal(size=(100, 16))]
    )
    rows = [(i, vector.tolist(), int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, rows)
    result_df = find_near_duplicates(
        embeddings_df, within="label", miss_rate=1e-7, block_size=16
    )
    assert values(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("n_vectors", [100, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    family = HashFamily.sized_for(n_vectors, 0.98, 0.01)
    groups = pa.array(np.zeros(2000, np.int64))
    batches = (pa.array(list(vectors)) for vectors in (base, similar, orthogonal))
    keys = [np.stack(family.keys(batch, groups).to_pylist()) for batch in batches]
    assert (keys[0] == keys[1]).any(axis=1).mean() >= 0.98
    assert (keys[0] == keys[2]).mean() <= 0.1 / n_vectors + 1e-5


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(31, [1e300], 1), (32, [1e-300, 0.0, 0.0], 1)]
    result_df = find_near_duplicates(
        with_clashing_columns(make_df(spark, EMBEDDING_SCHEMA, rows)), within="label"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22)]
    assert values(result_df) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
