"""Byte-pair encoding via a lookup table of the corpus's distinct words, and join-based decoding.

Spark tasks pre-tokenize the texts into words at boundaries where the tokenizer would also split.
Each distinct word is encoded once, and its token ids are decoded once by joining the vocabulary.
Word frequencies are heavily skewed, so the results are joined back to the word positions in two
parts. A bounded number of the most frequent words are broadcast and looked up map-side. The
remaining words use a shuffle join, in which no single join key dominates.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import feather
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer, decoders

from hazelake.llm.batches import (
    cut_before_spaces,
    list_lengths,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from hazelake.llm.staging import stage
from hazelake.session import get_shuffle_partitions
from hazelake.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]
# Maps each text to a list of words.
PreTokenizer = Callable[[pa.Array], pa.Array]

# Available output columns and their Spark types. Packed ids are 32-bit little-endian integers.
OUTPUT_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as in rows.
_MAX_FREQUENT_WORD_BYTES = 32
_WORDS_PER_BATCH = 1 << 18
_TEXT_KEY_SCHEMA = "block int, text_hash long"
_SPLIT_PROBE = "It's  a\ttest, of 12 cuts:\n\n (a) b "


@dataclass(frozen=True)
class Vocabulary:
    """Wraps a BPE tokenizer that drops whitespace, or a byte-level one that preserves it."""

    tokenizer: Tokenizer

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = cls(tokenizer)
        if vocabulary.is_byte_level:
            is_supported = (
                tokenizer.decode(tokenizer.encode(_SPLIT_PROBE).ids) == _SPLIT_PROBE
            )
        else:
            text_ids, *per_word_ids = _encode_texts(
                tokenizer, [_SPLIT_PROBE, *_SPLIT_PROBE.split()]
            )
            is_supported = tokenizer.decoder is None and text_ids == sum(
                per_word_ids, []
            )
        if not is_supported:
            raise ValueError(
                f"{path} cannot be encoded word by word and decoded piece by piece"
            )
        return vocabulary

    @property
    def is_byte_level(self) -> bool:
        """Whether decoding restores the original bytes rather than space-separated tokens."""
        return isinstance(self.tokenizer.decoder, decoders.ByteLevel)

    @property
    def glue(self) -> str:
        """The separator inserted between tokens when decoding."""
        return "" if self.is_byte_level else " "

    @property
    def split(self) -> PreTokenizer:
        """The pre-tokenizer that splits texts into words that can be encoded independently."""
        if not self.is_byte_level:
            return pc.ascii_split_whitespace
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        first_bytes = bytes(token.content.encode()[0] for token in added_tokens)
        return partial(cut_before_spaces, unless_before=first_bytes)

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its decoded bytes, ``piece``."""
        token_to_id = self.tokenizer.get_vocab()
        # Byte-level tokens map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        token_bytes = [
            (
                token.translate(to_latin1).encode("latin-1")
                if self.is_byte_level and token_id not in added_tokens
                else token.encode()
            )
            for token, token_id in token_to_id.items()
        ]
        return pa.table(
            {"id": pa.array(token_to_id.values(), pa.int32()), "piece": token_bytes}
        )


def build_word_table(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its ``count``, ``ids`` and ``packed_ids``."""
    spark = texts_df.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(vocabulary.tokenizer)

    def encode_words(words: pa.Array) -> pa.Array:
        ids = pa.array(
            _encode_texts(tokenizer_bc.value, words.to_pylist()), pa.list_(pa.int32())
        )
        buffers = (4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"))
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return pa.StructArray.from_arrays([ids, packed], ["ids", "packed_ids"])

    count_words = partial(_count_words, split=vocabulary.split)
    counts_df = texts_df.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    counts_df = counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    encoded = arrow_udf(encode_words, "ids array<int>, packed_ids binary")("word")
    return counts_df.withColumn("encoded", encoded).select("word", "count", "encoded.*")


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("ids",),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_frequent_words: int = 1 << 19,
    join_passes: int = 4,
) -> DataFrame:
    """Tokenize each document and return its id with the requested :data:`OUTPUT_TYPES` columns.

    Token ids match the tokenizer's output for the full text without adding special tokens, and
    ``decoded`` is the result of :func:`decode` on them. At most ``max_frequent_words`` words are
    broadcast. The rest are joined in ``join_passes`` passes, so that shuffle files hold only one
    pass's share at a time. Neither setting affects the result.

    Null text is treated as empty. Duplicate rows and rows with null or duplicate ids each produce
    their own output row. Other columns are ignored, and empty input produces no rows.
    """
    spark = documents_df.sparkSession
    n_partitions = get_shuffle_partitions(documents_df.sparkSession)
    text = make_valid_utf8(coalesce(text_column, lit(""))).alias("text")
    texts_df = documents_df.select(col(id_column).alias("id"), text)
    id_field = f"id {texts_df.schema['id'].dataType.simpleString()}"
    value_columns = ["packed_ids", *({"decoded"} & set(outputs))]

    with Scratch(spark) as scratch:
        with Scratch(spark) as temp_scratch:
            words_df = build_word_table(texts_df, vocabulary)
            if "decoded" in value_columns:
                words_df = decode(stage(words_df, temp_scratch), vocabulary)
            words_df = stage(words_df.select("word", "count", *value_columns), scratch)
        is_frequent, n_words = _build_frequent_word_filter(words_df, max_frequent_words)
        frequent = (
            words_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent = spark.sparkContext.broadcast(
            frequent.select(["word", *value_columns])
        )
        lookup_kwargs = {"split": vocabulary.split, "frequent": frequent}

        # Cogroup texts with their rare words in bounded-size blocks, keyed by text hash within each.
        block = pmod(
            F.hash("id", "text_hash"), lit(n_words // _WORDS_PER_BATCH + n_partitions)
        )
        texts_df = texts_df.withColumn("text_hash", xxhash64("text")).withColumn(
            "block", block
        )
        occurrences_df = texts_df.mapInArrow(
            partial(_extract_rare_words, **lookup_kwargs),
            f"{_TEXT_KEY_SCHEMA}, position int, word string",
        )
        rare_words_df = words_df.filter(~is_frequent).select("word", *value_columns)
        payloads_df = _join_rare_words(
            stage(occurrences_df, scratch), rare_words_df, join_passes
        )

    dictionary_encode = partial(_dictionary_encode_words, **lookup_kwargs)
    codes_df = texts_df.mapInArrow(
        dictionary_encode, f"{_TEXT_KEY_SCHEMA}, {id_field}, codes binary"
    )
    codes_df = (
        codes_df.repartition(n_partitions, "block").groupBy(codes_df.columns).count()
    )
    cogrouped = codes_df.groupBy("block").cogroup(
        payloads_df.repartition(n_partitions, "block").groupBy("block")
    )
    separator = vocabulary.glue
    assembled_df = cogrouped.applyInArrow(
        lambda rows, payloads: _assemble_outputs(
            rows, payloads, frequent.value, outputs, separator
        ),
        ", ".join(
            [
                id_field,
                "count long",
                *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
            ]
        ),
    )
    exploded_df = assembled_df.withColumn("copy", explode(sequence(lit(1), "count")))
    return exploded_df.select(col("id").alias(id_column), *outputs)


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Replace the token id column with ``decoded``, the detokenized text including special tokens.

    Ids are mapped to tokens by a broadcast join whose size is bounded by the vocabulary. The join
    preserves row order within a partition, so the tokens are concatenated without a shuffle.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid
    UTF-8 is replaced with U+FFFD. Each input row produces one output row. Other columns pass
    through, except that an existing ``decoded`` column is overwritten.
    """
    vocab_df = encoded_df.sparkSession.createDataFrame(vocabulary.pieces())
    other_columns = [
        encoded_df[name]
        for name in encoded_df.columns
        if name not in (ids_column, "decoded")
    ]
    row = struct(*other_columns, lit(True).alias("decoded"))
    ids_df = encoded_df.select(
        row.alias("row"), posexplode_outer(ids_column).alias("position", "id")
    )
    row_if_first = when(coalesce("position", lit(0)) == 0, col("row"))
    joined_df = ids_df.join(broadcast(vocab_df), "id", "left").select(
        row_if_first.alias("row"), "piece"
    )
    reassemble = partial(_reassemble_texts, glue=vocabulary.glue.encode())
    schema = StructType([joined_df.schema["row"]]).add("text", BinaryType())
    decoded = col("row").withField(
        "decoded", make_valid_utf8(col("text").cast("string"))
    )
    return (
        joined_df.mapInArrow(reassemble, schema)
        .select(decoded.alias("row"))
        .select("row.*")
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Disable tokenizer parallelism by default: Spark tasks already use every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_frequent_word_filter(words_df: DataFrame, limit: int) -> tuple[Column, int]:
    """Return a predicate matching at most ``limit`` frequent words, and the corpus word count.

    Both are derived from a log-scale frequency histogram with at most 512 bins.
    """
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequency_bin = floor(8 * log2("count"))
    bins_df = words_df.groupBy(frequency_bin).agg(count_if(is_short), F.sum("count"))
    histogram = sorted(bins_df.collect(), reverse=True)
    running_totals = accumulate(row[1] for row in histogram)
    cutoff_bin = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > limit), -1
    )
    return is_short & (frequency_bin > cutoff_bin), sum(row[2] for row in histogram)


def _join_rare_words(
    occurrences_df: DataFrame, words_df: DataFrame, join_passes: int
) -> DataFrame:
    """Join rare word occurrences to the word table, one compressed ``parcel`` per block and pass."""

    def serialize_block(words: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        feather.write_feather(words.drop("block").sort_by("text_hash"), sink, "zstd")
        return pa.table(
            {"block": words["block"][:1], "parcel": [sink.getvalue().to_pybytes()]}
        )

    payload_dfs = []
    for pass_index in range(join_passes):
        is_in_pass = pmod(xxhash64("word"), lit(join_passes)) == pass_index
        joined_df = (
            occurrences_df.filter(is_in_pass)
            .join(words_df.filter(is_in_pass), "word")
            .drop("word")
        )
        by_block = joined_df.repartition("block").distinct().groupBy("block")
        payload_dfs.append(
            stage(by_block.applyInArrow(serialize_block, "block int, parcel binary"))
        )
    return reduce(DataFrame.union, payload_dfs)


def _count_words(batches: Batches, split: PreTokenizer) -> Batches:
    for batch in rebatch_by_text_size(batches):
        counts = split(batch["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _extract_rare_words(
    batches: Batches, split: PreTokenizer, frequent: Broadcast
) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = split(batch["text"])
        rare_indices = pc.indices_nonzero(
            pc.invert(pc.is_in(words.flatten(), frequent.value["word"]))
        )
        rare_indices = rare_indices.to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(list_lengths(words))
        text_indices = offsets.searchsorted(rare_indices, "right") - 1
        positions = (rare_indices - offsets[text_indices]).astype(np.int32)
        keys = batch.select(["block", "text_hash"]).take(text_indices)
        occurrences = keys.append_column("position", pa.array(positions))
        yield occurrences.append_column("word", words.flatten().take(rare_indices))


def _dictionary_encode_words(
    batches: Batches, split: PreTokenizer, frequent: Broadcast
) -> Batches:
    """Replace each word with its 1-based rank among the frequent words, or 0 if it is rare.

    Split into byte planes and compressed, the codes are a quarter of the size of the text.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in rebatch_by_text_size(batches):
        words = split(batch["text"])
        ranks = (
            pc.index_in(words.flatten(), frequent.value["word"])
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        split_points = lengths_to_offsets(list_lengths(words))[1:-1]
        rank_bytes_per_text = np.split(
            ranks.view(np.uint8).reshape(-1, 4), split_points
        )
        codes = pa.array(
            [compress(rank_bytes.T.tobytes()) for rank_bytes in rank_bytes_per_text]
        )
        yield batch.select(["block", "text_hash", "id"]).append_column("codes", codes)


def _assemble_outputs(
    rows: pa.Table,
    payloads: pa.Table,
    frequent: pa.Table,
    outputs: Sequence[str],
    glue: str,
) -> pa.Table:
    """Build the output columns for each text in a block by concatenating its per-word values."""
    hashes = rows["text_hash"].to_numpy()
    _, unique_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    words, word_offsets = _look_up_words(rows.take(unique_indices), payloads, frequent)
    # A word made up only of uncommon whitespace characters has no tokens to concatenate.
    has_ids = pc.binary_length(words["packed_ids"]).to_numpy() > 0
    filtered_offsets = lengths_to_offsets(has_ids)[word_offsets]
    columns = {}
    for name in words.column_names:
        parts = pa.ListArray.from_arrays(
            filtered_offsets, words[name].combine_chunks().filter(has_ids)
        )
        columns[name] = pc.binary_join(parts, glue if name == "decoded" else b"")
    columns["n_tokens"] = pc.binary_length(
        columns["packed_ids"]
    ).to_numpy() // np.int64(4)
    if "ids" in outputs:
        ids = np.frombuffer(b"".join(columns["packed_ids"].to_pylist()), "<i4")
        columns["ids"] = pa.ListArray.from_arrays(
            lengths_to_offsets(columns["n_tokens"]), ids
        )
    output_columns = {name: columns[name].take(inverse_indices) for name in outputs}
    return pa.table({"id": rows["id"], "count": rows["count"], **output_columns})


def _look_up_words(
    texts: pa.Table, payloads: pa.Table, frequent: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return each word's lookup row and each text's offset. ``texts`` must be sorted by hash."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = (
        np.frombuffer(decompress(blob), np.uint8) for blob in texts["codes"].to_pylist()
    )
    byte_planes = [rank_bytes.reshape(4, -1) for rank_bytes in decompressed]
    offsets = lengths_to_offsets([planes.shape[1] for planes in byte_planes])
    ranks = np.ascontiguousarray(np.hstack(byte_planes).T).view(np.int32).ravel()
    ranks = pa.array(ranks).dictionary_encode()
    frequent_indices = ranks.dictionary.to_numpy() - 1
    codes = ranks.indices.to_numpy().copy()
    lookup = frequent.drop("word").take(
        pa.array(frequent_indices, mask=frequent_indices < 0)
    )
    for payload in payloads["parcel"]:
        rare = feather.read_table(
            pa.BufferReader(payload.as_buffer()), use_threads=False
        )
        text_indices = (
            texts["text_hash"].to_numpy().searchsorted(rare["text_hash"].to_numpy())
        )
        codes[offsets[text_indices] + rare["position"].to_numpy()] = len(
            lookup
        ) + np.arange(len(rare))
        lookup = pa.concat_tables(
            [lookup, rare.select(lookup.column_names).cast(lookup.schema)]
        )
    return lookup.combine_chunks().take(codes), offsets


def _reassemble_texts(batches: Batches, glue: bytes) -> Batches:
    """Concatenate the tokens of each text. A non-null ``row`` marks a text's first token."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        text_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(text_starts) and sum(map(len, buffered)) >= _WORDS_PER_BATCH:
            last_start = text_starts[-1].as_py()
            yield _concat_chunks(
                pa.concat_batches([*buffered, batch[:last_start]]), glue
            )
            buffered, batch = [], batch[last_start:]
        buffered.append(batch)
    if buffered:
        yield _concat_chunks(pa.concat_batches(buffered), glue)


def _concat_chunks(tokens: pa.RecordBatch, glue: bytes) -> pa.RecordBatch:
    text_starts = (
        pc.indices_nonzero(tokens["row"].is_valid()).to_numpy().astype(np.int64)
    )
    non_null_offsets = lengths_to_offsets(
        tokens["piece"].is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = non_null_offsets[np.append(text_starts, len(tokens))]
    token_lists = pa.ListArray.from_arrays(offsets, tokens["piece"].drop_null())
    texts = pc.binary_join(token_lists, pa.scalar(glue, tokens["piece"].type))
    return pa.record_batch({"row": tokens["row"].take(text_starts), "text": texts})
