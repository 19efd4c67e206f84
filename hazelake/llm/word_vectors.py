"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Each token has a fixed sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so tokens in similar contexts get similar vectors.
Symbol runs and newlines count as tokens, and case is preserved, since both help distinguish prose
from junk. Tokens are hashed into a fixed number of buckets (slots), which bounds the table size for
any corpus. Additional features encode word shape, the only signal available for a rare token whose
bucket is dominated by hash collisions.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.llm.batches import chunk_text
from hazelake.llm.hashing import hash_uint64

# The shape of an alphanumeric token is a bitmask of its byte classes, with non-ASCII bytes treated
# as lowercase. The other shapes are a single symbol, multiple symbols, and newlines.
_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
_SYMBOLS = 9
_LINE_END = 10
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _LOWER
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = _UPPER
_BYTE_CLASSES[[*string.digits.encode()]] = _DIGIT
_BYTE_CLASSES[[*string.whitespace.encode()]] = _SPACE
_BYTE_CLASSES[ord("\n")] = _LINE_END
# A token is a sequence of consecutive bytes with the same run class.
_RUN_CLASSES = np.where(np.isin(_BYTE_CLASSES, (_UPPER, _DIGIT)), _LOWER, _BYTE_CLASSES)
# A token's hash is the sum of one pseudorandom value per (position, byte) pair.
_BYTE_HASHES = hash_uint64(np.arange(1 << 16, dtype=np.uint64), 0).astype(np.uint32)
# The non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 1 << 18


def split_words(text: bytes | None, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the full text and return the hash bucket and word shape of each token."""
    chunk_tokens = []
    for chunk in chunk_text(text or b" "):
        data = np.frombuffer(chunk, np.uint8)
        run_classes = _RUN_CLASSES.take(data)
        bounds = np.flatnonzero(
            np.concatenate([[True], run_classes[1:] != run_classes[:-1], [True]])
        )
        starts = bounds[:-1]
        lengths = bounds[1:] - bounds[:-1]
        offsets = np.arange(len(data)) - starts.repeat(lengths)
        hashes = np.add.reduceat(
            _BYTE_HASHES.take((offsets & 255) << 8 | data), starts, dtype="u4"
        )
        shapes = np.bitwise_or.reduceat(_BYTE_CLASSES.take(data), starts)
        shapes[(shapes == _SYMBOL) & (lengths > 1)] = _SYMBOLS
        is_token = shapes != _SPACE
        chunk_tokens.append((hashes[is_token] % n_buckets, shapes[is_token]))
    return tuple(map(np.concatenate, zip(*chunk_tokens)))


def fit_word_vectors(
    texts_df: DataFrame, n_buckets: int = 1 << 15, n_dims: int = 64, seed: int = 0
) -> np.ndarray:
    """Fit a unit vector for each hash bucket from the binary ``text`` column.

    Each vector combines the bucket's mean-centred context vector and its own index vector with
    equal weight. Each task accumulates partial sums locally. The sums are integers, so the result
    does not depend on the partitioning.
    """
    rng = np.random.default_rng(seed)
    places = (
        rng.random((n_dims, n_buckets)).argsort(axis=0)[: len(_SIGNS)].astype(np.int16)
    )
    axes = [f"axis_{i}" for i in range(n_dims)]
    sum_partition = partial(_sum_context_vectors, places=places, axes=axes)
    partial_sums_df = texts_df.mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in ["slot", *axes])
    )
    sums = (
        partial_sums_df.groupBy("slot")
        .agg(*(F.sum(axis).alias(axis) for axis in axes))
        .toArrow()
    )

    contexts = np.zeros((n_buckets, n_dims))
    index_vectors = np.zeros((n_buckets, n_dims))
    if len(sums := sums.sort_by("slot")):
        normalized = _normalize_rows(
            np.column_stack([sums[axis].to_numpy() for axis in axes])
        )
        contexts[sums["slot"].to_numpy()] = _normalize_rows(
            normalized - normalized.mean(axis=0)
        )
    for sign, dim_indices in zip(_SIGNS, places):
        index_vectors[np.arange(n_buckets), dim_indices] = sign
    return _normalize_rows(contexts + _normalize_rows(index_vectors)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each binary text into one feature row.

    A row contains the mean vector, the word shape frequencies, the mean vector over distinct
    tokens, the norms of both means, the log total and distinct token counts, and the mean cosine
    similarity of adjacent tokens. The norms and similarity increase with repetition. A text with no
    tokens yields all zeros.
    """
    n_buckets, n_dims = vectors.shape
    means = np.zeros((len(texts), 2, n_dims))
    shape_freqs = np.zeros((len(texts), _LINE_END + 1))
    token_counts = np.zeros((len(texts), 2))
    similarity = np.zeros((len(texts), 1))
    for row, text in enumerate(texts):
        tokens, shapes = split_words(text.as_py(), n_buckets)
        if len(tokens):
            shape_freqs[row] = np.bincount(shapes, minlength=_LINE_END + 1) / len(
                tokens
            )
            distinct, counts = np.unique(tokens, return_counts=True)
            weights = np.stack(
                [counts / len(tokens), np.full(len(distinct), 1 / len(distinct))]
            )
            means[row], token_counts[row] = weights @ vectors[distinct], (
                len(tokens),
                len(distinct),
            )
            for left, right in _iter_bigram_chunks(tokens, _WORDS_PER_BATCH // n_dims):
                similarity[row] += np.vdot(
                    vectors.take(left, 0), vectors.take(right, 0)
                ) / len(tokens)
    norms = np.linalg.norm(means, axis=2)
    return np.hstack(
        [
            means[:, 0],
            shape_freqs,
            means[:, 1],
            norms,
            np.log1p(token_counts),
            similarity,
        ]
    )


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], places: np.ndarray, axes: list[str]
) -> Iterator[pa.RecordBatch]:
    n_buckets = places.shape[1]
    sums = np.zeros(n_buckets * len(axes), np.int64)
    for left, right in _batch_bigrams(batches, n_buckets):
        for token, neighbour in ((left, right), (right, left)):
            for sign, dim_indices in zip(_SIGNS, places):
                np.add.at(sums, token * len(axes) + dim_indices[neighbour], sign)
    sums = sums.reshape(n_buckets, len(axes))
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_buckets, **dict(zip(axes, sums[nonzero_buckets].T))}
    )


def _batch_bigrams(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's bigrams as two-row arrays of bounded length."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for text in batch["text"]:
            for left, right in _iter_bigram_chunks(
                split_words(text.as_py(), n_buckets)[0], _WORDS_PER_BATCH
            ):
                buffer.append((left, right))
                n_buffered += len(left)
                if n_buffered >= _WORDS_PER_BATCH:
                    yield np.hstack(buffer, dtype=np.int64)
                    buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer, dtype=np.int64)


def _iter_bigram_chunks(
    tokens: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(tokens) - 1, limit):
        chunk = tokens[start : start + limit + 1]
        yield chunk[:-1], chunk[1:]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
