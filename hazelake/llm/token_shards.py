"""Write and read a corpus as binary token shards in training order.

A keyed permutation assigns each packed sequence a global position, its *slot*. Each shard stores a
range of slots at a fixed stride, without headers, so a trainer can read the files sequentially and
resume from a single slot number::

    folder/shard-000000.bin   slots 0, 1, ... as little-endian token ids
    folder/index-.../         Parquet index of each slot's contents
    folder/manifest.json      the layout; written last, so it acts as the commit marker
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from hazelake.llm.packing import pack_sequences, token_type
from hazelake.llm.permutation import Permutation
from hazelake.llm.staging import low_footprint_conf, stage
from hazelake.sources import folders
from hazelake.sources.scratch import Scratch

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_of_text: int
    key: str
    index_folder: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def write_shards(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardLayout:
    """Tokenise, pack and permute all texts, and write them to a folder shared by the executors.

    Shards are written in up to ``waves`` passes, so shuffle files hold only one pass's tokens at a
    time. Each shard is written atomically, and every task attempt writes the same bytes. The output
    is deterministic for the same partitioning and key, so an interrupted job can be rerun on the
    same folder. Raises ``FileExistsError`` if the folder is already complete.

    A null or empty text produces only the end-of-text id, and a long text spans several sequences.
    Special-token strings are encoded as ordinary text. Duplicate rows are not removed, and null ids
    are indexed as null. Other columns are ignored. Empty input produces a manifest and no shards.
    """
    spark = documents.sparkSession
    uri = _qualify_path(documents.sparkSession, folder)
    if folders.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} holds a complete set of shards")
    with Scratch(spark) as scratch:
        packed_df = stage(
            pack_sequences(
                documents, encoding, sequence_length, id_column, text_column
            ),
            scratch,
        )
        shape = (packed_df.count(), sequence_length, sequences_per_shard)
        index_folder = f"index-{uuid4().hex}"
        layout = ShardLayout(
            *shape, token_type(encoding), encoding.eot_token, key, index_folder
        )
        slots_df = _with_slots(packed_df, Permutation(layout.n_sequences, key), scratch)
        index_df = slots_df.select("slot", "sequence", "n_tokens", "doc_ids")
        index_df.write.parquet(f"{folder}/{index_folder}")

        shards_per_wave = max(math.ceil(layout.n_shards / waves), 1)
        shard = expr(f"CAST(slot DIV {sequences_per_shard} AS int)")
        for start in range(0, layout.n_shards, shards_per_wave):
            count = min(shards_per_wave, layout.n_shards - start)
            wave_df = slots_df.select("slot", "tokens").filter(
                shard.between(start, start + count - 1)
            )
            # Slots are contiguous, so partition boundaries are exact and need no sampling.
            sorted_df = wave_df.repartitionById(
                count, shard - start
            ).sortWithinPartitions("slot")
            write = partial(_write_shard, folder=uri, layout=layout)
            with low_footprint_conf(spark):
                sorted_df.mapInArrow(write, "shard int").write.format("noop").mode(
                    "append"
                ).save()
    _write_atomically(
        uri, _MANIFEST, iter([json.dumps(asdict(layout), indent=2).encode()])
    )
    return layout


def read_layout(folder: str) -> ShardLayout:
    """Read the layout from the manifest of a complete folder."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_batches(
    folder: str, start: int = 0, stop: int | None = None, batch_size: int = 512
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield training batches from slot ``start`` onwards as (first slot, token matrix) tuples."""
    layout = read_layout(folder)
    fs, path = FileSystem.from_uri(folder)
    stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
    while start < stop:
        shard, slot_offset = divmod(start, layout.sequences_per_shard)
        end = min(layout.slots_of(shard).stop, stop)
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride)
            for slot in range(start, end, batch_size):
                count = min(batch_size, end - slot)
                tokens = np.frombuffer(
                    file.read(count * layout.stride), layout.token_type
                )
                yield slot, tokens.reshape(count, layout.sequence_length)
        start = end


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as a DataFrame of ``slot`` and binary ``tokens``."""
    uri = _qualify_path(spark, folder)
    layout = read_layout(uri)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            slots = layout.slots_of(shard)
            for first_slot, rows in read_batches(uri, slots.start, slots.stop):
                tokens = [row.tobytes() for row in rows]
                yield pa.record_batch(
                    {"slot": first_slot + np.arange(len(rows)), "tokens": tokens}
                )

    return spark.range(layout.n_shards).mapInArrow(
        read_shards, "slot long, tokens binary"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``slot``, ``sequence`` (in corpus order), ``n_tokens`` and ``doc_ids``."""
    layout = read_layout(_qualify_path(spark, folder))
    return spark.read.parquet(f"{folder}/{layout.index_folder}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Resolve a path to a URI as Spark does. PyArrow treats a path without a scheme as local."""
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _with_slots(
    packed_df: DataFrame, permutation: Permutation, scratch: Scratch
) -> DataFrame:
    def to_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequences.to_numpy()))

    # The offsets table has only one row per task of the packing stage.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = stage(
        packed_df.groupBy("part").count().select("part", offset.alias("ahead")), scratch
    )
    sequence = col("ahead") + col("number")
    numbered_df = packed_df.join(broadcast(offsets), "part").withColumn(
        "sequence", sequence
    )
    # Mark the UDF as nondeterministic so that a filter on the slot does not evaluate it twice.
    return numbered_df.withColumn(
        "slot", arrow_udf(to_slots, "long").asNondeterministic()("sequence")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    shard = first_batch["slot"][0].as_py() // layout.sequences_per_shard

    def iter_token_bytes() -> Iterator[bytes]:
        expected_slots = layout.slots_of(shard)
        for batch in chain([first_batch], batches):
            if batch["slot"].to_pylist() != list(expected_slots[: len(batch)]):
                raise RuntimeError(f"shard {shard} was given other slots than its own")
            expected_slots = expected_slots[len(batch) :]
            yield from (tokens.as_py() for tokens in batch["tokens"])
        if expected_slots:
            raise RuntimeError(f"shard {shard} lacks {len(expected_slots)} sequences")

    _write_atomically(folder, _shard_name(shard), iter_token_bytes())
    yield pa.record_batch({"shard": pa.array([shard], pa.int32())})


def _write_atomically(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``name``."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for chunk in chunks:
            file.write(chunk)
    fs.move(temp_path, f"{path}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
