"""Test BPE encoding and decoding against the reference tokenizer run on full texts."""

from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders

from hazelake.llm import bpe, queries
from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    with_task_failures,
    edge_case_texts,
    get_executed_plan,
    read_stored_rows,
)

# Synthetic text with embedded special tokens.
SPECIAL_TOKEN_TEXT = "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> 'll \u00a0 'LL"


@pytest.fixture(scope="module")
def words(tokenizer_dir) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(str(tokenizer_dir / "word_bpe_49k.json"))


def encode_and_decode(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        ids,
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def test_sample_round_trip_matches_reference_tokenizer(spark, sample, words):
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        ids, packed, decoded = encode_and_decode(words.tokenizer, text)
        digests = (
            sha256(content).hexdigest() for content in (packed, decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.bpe_round_trip(spark, sample)) == sorted(expected)


@pytest.mark.parametrize(
    "name, max_frequent_words",
    [("word_bpe_49k.json", 0), ("word_bpe_49k.json", 300), ("byte_bpe_50k.json", 300)],
)
def test_handles_edge_case_texts_and_duplicate_rows(
    spark, tokenizer_dir, name, max_frequent_words
):
    vocabulary = bpe.Vocabulary.from_file(str(tokenizer_dir / name))
    rows = [
        *enumerate(edge_case_texts()),
        (19, SPECIAL_TOKEN_TEXT),
        (19, SPECIAL_TOKEN_TEXT),
        (19, "other"),
        (None, "no id"),
    ]
    output_columns = ["ids", "packed_ids", "decoded"]
    documents_df = with_task_failures(create_documents_df(spark, rows), "doc_id")
    encoded_df = bpe.encode(
        documents_df, vocabulary, output_columns, max_frequent_words=max_frequent_words
    )
    expected = [
        (doc_id, *encode_and_decode(vocabulary.tokenizer, text))
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.collect(), expected)
    decoded_df = bpe.decode(encoded_df.select("doc_id", "ids"), vocabulary)
    assert_same_rows(decoded_df.collect(), [(row[0], row[-1]) for row in expected])
    if vocabulary.is_byte_level:
        assert [row[-1] for row in expected] == [text or "" for _, text in rows]


def test_decode_skips_unknown_ids_and_avoids_shuffle(spark, words):
    id_lists = [None, [], [10**6], [None, 320, -1, 49407], [320]]
    rows = [(i, ids, 0) for i, ids in enumerate(id_lists)]
    encoded_df = make_df(spark, "n int, ids array<int>, decoded int", rows)
    decoded_df = bpe.decode(encoded_df, words)
    assert values(decoded_df) == list(
        enumerate(["", "", "", "a</w> <|endoftext|>", "a</w>"])
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded_df
    ) and "hashpartitioning" not in get_executed_plan(decoded_df)


def test_rejects_tokenizer_with_unsupported_decoder(words, tmp_path):
    tokenizer = Tokenizer.from_str(words.tokenizer.to_str())
    tokenizer.decoder = decoders.BPEDecoder()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="piece by piece"):
        bpe.Vocabulary.from_file(str(tmp_path / "other.json"))


def test_handles_empty_input(spark):
    assert queries.compute_token_digests(create_documents_df(spark, [])).collect() == []
