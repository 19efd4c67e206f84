"""Test token shards by reading them back in corpus order and comparing with the tokenizer output."""

from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazelake.llm import packing, queries, token_shards
from hazelake.llm.permutation import Permutation
from tests.builders import values
from tests.llm.corpus import (
    create_documents_df,
    with_task_failures,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)

ROWS = [
    *enumerate(
        [*edge_case_texts(), *(generate_text(Random(n), 7 * n) for n in range(40))]
    ),
    (100, "a made-up <|endoftext|> in a text"),
    (100, "a made-up <|endoftext|> in a text"),
    (None, "no id"),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 1000}


@pytest.fixture(scope="module")
def encoding(tokenizer_dir):
    return packing.load_encoding(str(tokenizer_dir / "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def folder(spark, encoding, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("shards") / "época 0")
    token_shards.write_shards(
        create_documents_df(spark, ROWS), encoding, path, **SMALL_SHARD_OPTIONS
    )
    return path


def read(folder: str, **read_options) -> np.ndarray:
    return np.vstack(
        [batch for _, batch in token_shards.read_batches(folder, **read_options)]
    )


@settings(deadline=None)
@given(st.integers(0, 3000), st.text(max_size=5))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = Permutation(size, key)
    indexes = np.arange(size)
    slots = permutation.slots(indexes)
    assert np.array_equal(np.sort(slots), indexes)
    assert np.array_equal(permutation.indexes(slots), indexes)


def test_different_keys_give_uncorrelated_permutations_of_large_range():
    indexes = np.arange(20_000)
    slots_a, slots_b = (Permutation(10**13, key).slots(indexes) for key in "ab")
    assert slots_a.max() < 10**13
    assert (
        np.abs(
            np.corrcoef([indexes, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \n\t\xa0\u2003\u3000's1.aé€", max_size=12), min_size=1, max_size=5
    )
)
def test_tokenizing_distinct_words_once_matches_reference_encoding(encoding, texts):
    tokens, end_offsets = packing._tokenise(pa.array(["skipped", *texts])[1:], encoding)
    expected = [[*encoding.encode_ordinary(text), encoding.eot_token] for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, end_offsets[:-1])
    ] == expected


def test_shards_contain_each_token_once_and_index_maps_to_documents(
    spark, encoding, folder
):
    sequences = read(folder)
    layout = token_shards.read_layout(folder)
    index = token_shards.read_index(spark, folder).orderBy("sequence").collect()
    slots = Permutation(layout.n_sequences, layout.key).slots(np.arange(len(sequences)))
    assert [entry.slot for entry in index] == slots.tolist()

    expected = [
        [*encoding.encode_ordinary(text or ""), encoding.eot_token] for _, text in ROWS
    ]
    tokens = np.concatenate(
        [sequences[entry.slot, : entry.n_tokens] for entry in index]
    )
    assert np.array_equal(tokens, np.concatenate(expected))
    token_to_row = np.repeat(np.arange(len(ROWS)), list(map(len, expected)))
    for entry, row_indexes in zip(
        index, np.split(token_to_row, np.cumsum([e.n_tokens for e in index]))
    ):
        assert entry.doc_ids == [ROWS[i][0] for i in np.unique(row_indexes)]
        assert set(sequences[entry.slot, entry.n_tokens :]) <= {encoding.eot_token}


def test_reader_resumes_from_arbitrary_slot(folder):
    shard_sizes = [file.stat().st_size for file in sorted(Path(folder).glob("shard-*"))]
    assert len(shard_sizes) > 4 and set(shard_sizes[:-1]) == {1000 * 64 * 2}
    assert np.array_equal(
        read(folder, start=999, stop=2001, batch_size=7), read(folder)[999:2001]
    )


def test_failed_write_can_be_retried(spark, encoding, folder, tmp_path, monkeypatch):
    def crash(*_, **__):
        raise OSError("made-up failure before the manifest is written")

    def write():
        documents_df = with_task_failures(create_documents_df(spark, ROWS), "doc_id")
        token_shards.write_shards(
            documents_df, encoding, str(tmp_path), waves=1, **SMALL_SHARD_OPTIONS
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(token_shards, "asdict", crash)
        write()
    with pytest.raises(FileNotFoundError):
        token_shards.read_layout(str(tmp_path))
    write()
    assert np.array_equal(read(str(tmp_path)), read(folder))
    with pytest.raises(FileExistsError):
        write()


def test_spark_reader_matches_batch_reader(spark, folder):
    digests_df = token_shards.read_sequences(spark, folder).selectExpr(
        "slot", "sha2(tokens, 256)"
    )
    assert values(digests_df) == list(
        enumerate(sha256(row).hexdigest() for row in read(folder))
    )


def test_sample_shards_cover_all_documents_and_tokens(spark, sample, encoding):
    rows = queries.training_shards(spark, sample).collect()
    texts = dict(read_stored_rows(sample, "documents", "doc_id", "text"))
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == set(texts)
    n_tokens = sum(len(encoding.encode_ordinary(text)) + 1 for text in texts.values())
    assert sum(row.n_tokens for row in rows) == n_tokens


def test_handles_empty_input(spark, encoding, tmp_path):
    assert (
        token_shards.write_shards(
            create_documents_df(spark, []), encoding, str(tmp_path)
        ).n_shards
        == 0
    )
    assert token_shards.read_sequences(spark, str(tmp_path)).collect() == []
    assert token_shards.read_index(spark, str(tmp_path)).collect() == []
