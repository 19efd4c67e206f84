"""Tokenize documents and pack them into fixed-length sequences."""

import base64
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from hazelake.llm.batches import (
    cut_before_spaces,
    lengths_to_offsets,
    rebatch_by_text_size,
)

# Pre-tokenization regex that the byte-level BPE rank files expect.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
_WORDS_PER_BATCH = 1 << 14


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """Load a byte-level BPE from a ``.tiktoken`` file, using the next free id for end-of-text."""
    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    special_tokens = {END_OF_TEXT: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def token_type(encoding: tiktoken.Encoding) -> str:
    """Return the NumPy dtype used to store the encoding's token ids."""
    return "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"


def pack_sequences(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Concatenate each partition's documents and split them into sequences of ``length`` tokens.

    Each sequence has ``part`` (the partition id), ``number`` (its zero-based index in the
    partition), ``tokens`` as bytes, ``n_tokens`` and the ``doc_ids`` it spans. The end-of-text token
    follows every document and also pads each partition's last sequence beyond ``n_tokens``.
    """
    broadcast_encoding = documents.sparkSession.sparkContext.broadcast(encoding)
    text = make_valid_utf8(coalesce(col(text_column), lit("")))
    texts_df = documents.select(
        col(id_column).cast("long").alias("id"), text.alias("text")
    )
    schema = "part int, number long, n_tokens int, doc_ids array<long>, tokens binary"
    return texts_df.mapInArrow(
        partial(_pack_partition, encoding=broadcast_encoding, length=length), schema
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoding: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    tokens = np.empty(0, token_type(encoding.value))
    # Ids and end offsets of the documents that still have buffered tokens.
    doc_ids, doc_ends = [], np.empty(0, np.int64)
    n_emitted = 0

    def build_batch(n_sequences: int) -> pa.RecordBatch:
        starts = np.arange(n_sequences) * length
        first_docs = doc_ends.searchsorted(starts, "right")
        last_docs = doc_ends.searchsorted(starts + length)
        padded = np.full(n_sequences * length, encoding.value.eot_token, tokens.dtype)
        padded[: len(tokens)] = tokens[: len(padded)]
        sequence_doc_ids = [
            doc_ids[first : last + 1] for first, last in zip(first_docs, last_docs)
        ]
        columns = {
            "part": np.full(n_sequences, TaskContext.get().partitionId(), np.int32),
            "number": n_emitted + np.arange(n_sequences),
            "n_tokens": np.minimum(len(tokens) - starts, length).astype(np.int32),
            "doc_ids": pa.array(sequence_doc_ids, pa.list_(pa.int64())),
            "tokens": [
                sequence.tobytes() for sequence in padded.reshape(n_sequences, length)
            ],
        }
        return pa.record_batch(columns)

    for batch in rebatch_by_text_size(batches):
        batch_tokens, batch_ends = _tokenise(batch["text"], encoding.value)
        doc_ids += batch["id"].to_pylist()
        doc_ends = np.concatenate([doc_ends, len(tokens) + batch_ends])
        tokens = np.concatenate([tokens, batch_tokens])
        if n_sequences := len(tokens) // length:
            yield build_batch(n_sequences)
            n_consumed = n_sequences * length
            n_finished_docs = doc_ends.searchsorted(n_consumed, "right")
            tokens, doc_ids, doc_ends = (
                tokens[n_consumed:],
                doc_ids[n_finished_docs:],
                doc_ends[n_finished_docs:] - n_consumed,
            )
            n_emitted += n_sequences
    if len(tokens):
        yield build_batch(1)


def _tokenise(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat token array, with end-of-text after each text, and each text's end offset.

    Tokens never cross the boundary before a word's leading space, so each distinct word is encoded
    only once.
    """
    word_lists = cut_before_spaces(texts)
    words = word_lists.values.dictionary_encode()
    encoded_chunks = [
        _bpe_encode_words(words.dictionary[start : start + _WORDS_PER_BATCH], encoding)
        for start in range(0, len(words.dictionary) + 1, _WORDS_PER_BATCH)
    ]
    word_tokens = pa.concat_arrays(encoded_chunks).take(words.indices)
    ends = word_tokens.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]]
    tokens = np.insert(word_tokens.values.to_numpy(), ends, encoding.eot_token)
    return tokens, ends + np.arange(1, len(ends) + 1)


def _bpe_encode_words(words: pa.Array, encoding: tiktoken.Encoding) -> pa.Array:
    token_ids = list(
        map(encoding.encode_ordinary, words.to_numpy(zero_copy_only=False))
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain(*token_ids), token_type(encoding))
    )
