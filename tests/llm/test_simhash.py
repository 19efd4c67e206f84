"""Test SimHash clustering against a reference implementation with brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazelake.llm import queries, simhash
from hazelake.llm.simhash import HammingSearch
from hazelake.session import session_settings
from tests.builders import make_df, values
from tests.llm.corpus import (
    create_documents_df,
    edge_case_texts,
    get_executed_plan,
    generate_text,
    compute_connected_components,
    read_stored_rows,
)


def compute_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return compute_connected_components(fingerprints, edges)


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample, tmp_path
):
    texts = read_stored_rows(sample, "documents", "doc_id", "text")
    texts += [(10**6 + doc_id, f"{text} and more") for doc_id, text in texts[:100]]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {doc_id: compute_simhash(text) for doc_id, text in texts}
    clusters = cluster_fingerprints(expected)
    assert len(set(clusters.values())) < len(set(expected.values())) < len(expected)
    assert values(queries.simhash_duplicates(spark, str(tmp_path))) == sorted(
        (doc_id, f"{fingerprint:016x}", clusters[doc_id])
        for doc_id, fingerprint in expected.items()
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    rows = [
        *enumerate(edge_case_texts()),
        (4, "Two  WORDS"),
        (20, "two\nwords"),
        (None, "one"),
    ]
    actual = values(simhash.near_duplicates(create_documents_df(spark, rows)))
    text_by_id = dict(rows)
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == [
        compute_simhash(text_by_id[row[0]]) for row in actual
    ]
    assert [cluster_id for *_, cluster_id in actual] == [
        0,
        0,
        0,
        3,
        4,
        4,
        5,
        6,
        7,
        4,
        None,
    ]


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearch(),
        HammingSearch(3, 4, 3),
        HammingSearch(3, 7, 7),
        HammingSearch(2, 5, 3),
        HammingSearch(0, 1, 1),
    ],
)
def test_tables_and_chain_filter_cover_all_differences_within_max_distance(ring):
    flipped_bits = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    covered = np.zeros(len(differences), bool)
    for start, mask in ring.tables():
        is_candidate = differences & mask == 0
        for length in range(1, ring.chain + 1):
            prefix_distance = np.bitwise_count(
                differences & ring.mask(start, range(length))
            )
            is_candidate &= (
                prefix_distance <= length * ring.max_distance / ring.segments
            )
        covered |= is_candidate
    assert covered.all()


@pytest.mark.parametrize("ring", [HammingSearch(), HammingSearch(5, 6, 3)])
def test_dense_near_duplicate_clusters_match_brute_force(spark, ring):
    rng = Random(2)
    fingerprints = {
        n: -12345
        ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randrange(12)))
        for n in range(500)
    }
    fingerprints_df = make_df(spark, "id long, fingerprint long", fingerprints.items())
    expected = cluster_fingerprints(fingerprints, ring.max_distance)
    assert 1 < len(set(expected.values())) < 400
    components_df = simhash.group_fingerprints(fingerprints_df, ring, block_size=16)
    assert dict(values(components_df, "id", "component_id")) == expected


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(Random(3), 3000)
    other_text = generate_text(Random(4), 50)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, other_text),
        (None, other_text),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id", "first") == [
        (2, "extra"),
        (9, "extra"),
        (None, "extra"),
    ]


def test_null_id_rows_are_deduplicated_by_text(spark):
    rows = [
        (None, "a b c"),
        (None, "a b c"),
        (None, "d e f"),
        (1, "g"),
        (2, "g"),
        (2, "g"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(create_documents_df(spark, rows))
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, "g"),
        (None, "a b c"),
        (None, "d e f"),
    ]


@pytest.mark.parametrize("broadcast_limit, shuffles", [("10m", 0), ("-1", 2)])
def test_dedup_shuffles_only_for_a_single_join(
    spark, sample, broadcast_limit, shuffles
):
    documents_df = queries.read_table(spark, sample, "documents")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduplicated_df = simhash.drop_near_duplicates(documents_df)
        assert (
            get_executed_plan(deduplicated_df).count("Exchange hashpartitioning")
            == shuffles
        )
        actual = values(deduplicated_df, "doc_id")
    texts = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = cluster_fingerprints(
        {doc_id: compute_simhash(text) for doc_id, text in texts}, 3
    )
    assert actual == sorted(set(expected.values()))


def test_hamming_search_rejects_too_few_segments():
    with pytest.raises(ValueError, match="more segments"):
        HammingSearch(max_distance=4, segments=4, chain=2)


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).collect() == []
