"""Near-duplicate text detection using SimHash with pigeonring filtering.

A 64-bit fingerprint is split into a ring of m segments. If two fingerprints differ in at most d
bits, there is a starting segment from which the first l segments differ in at most l * d / m bits,
for every l (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
2018).

This chain of segments prunes candidates in two steps. First, its distance budgets allow only a few
segments to differ, so the rest form the bucket key. The defaults give 24 keys of 32 bits, whereas
the pigeonhole principle on four segments gives 16-bit keys and buckets 65,536 times as large.
Second, pairs within a bucket must satisfy the budget of every chain prefix before their full
Hamming distance is computed. Neither step introduces false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    posexplode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from hazelake.llm import buckets
from hazelake.llm.batches import chunk_text
from hazelake.llm.buckets import Pairs
from hazelake.llm.components import connected_components
from hazelake.llm.staging import stage
from hazelake.sources.scratch import Scratch

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class HammingSearch:
    """Search for fingerprint pairs within a Hamming distance of ``max_distance``.

    ``segments`` and ``chain`` affect performance only, not the result.
    """

    max_distance: int = 3
    segments: int = 8
    chain: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= BITS:
            raise ValueError(
                "a ring needs more segments than differing bits, and at most 64"
            )
        if not 1 <= self.chain <= self.segments:
            raise ValueError("a chain has from one to all of the ring's segments")

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance for the first ``length`` segments of a chain."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from ``start``."""
        selected = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit for bit in range(BITS) if bit * self.segments // BITS in selected
        )

    def tables(self) -> list[tuple[int, int]]:
        """Return the start segment and bucket key mask of each hash table.

        There is one table per start segment and valid choice of segments that may differ.
        """
        offsets = range(self.chain)
        return [
            (start, self.mask(start, set(offsets) - set(wildcards)))
            for start in range(self.segments)
            for wildcards in combinations(offsets, self.budget(self.chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(wildcards, 1)
            )
        ]

    def check(self, batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], Pairs]:
        """Build a filter for candidate pairs that checks chain prefixes, then the full distance."""
        bits = batch["fingerprint"].to_numpy().view(np.uint64)
        table_ids = batch["table"].to_numpy()
        starts = [start for start, _ in self.tables()]
        # Among prefixes with the same budget, the longest is the most selective.
        max_lengths = {
            self.budget(length): length for length in range(1, self.chain + 1)
        }
        prefix_masks = {
            budget: np.array(
                [self.mask(start, range(length)) for start in starts], np.uint64
            )
            for budget, length in max_lengths.items()
        }

        def filter_pairs(a: np.ndarray, b: np.ndarray) -> Pairs:
            for budget, masks in prefix_masks.items():
                in_budget = (
                    np.bitwise_count((bits[a] ^ bits[b]) & masks[table_ids[a]])
                    <= budget
                )
                a, b = a[in_budget], b[in_budget]
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= self.max_distance
            return a[is_match], b[is_match]

        return filter_pairs


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return arrow_udf(simhash_batch, "long")(text.cast("binary"))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Null and blank texts are
    matched like any other text, and duplicate rows are preserved. A row with a null id is excluded
    from matching and has a null component. Other columns are ignored, and empty input returns no
    rows.
    """
    simhash_col = fingerprint(col(text_column), shingle_words).alias("fingerprint")
    hashed_df = stage(
        documents.select(col(id_column).cast("long").alias("id"), simhash_col)
    )
    return group_fingerprints(hashed_df, search).withColumnRenamed("id", id_column)


def group_fingerprints(
    df: DataFrame, search: HammingSearch = HammingSearch(), block_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so each distinct value is searched only once.
    """
    keys = [
        col("fingerprint").bitwiseAND(_to_signed_int64(mask))
        for _, mask in search.tables()
    ]
    grouped = df.filter(col("id").isNotNull()).groupBy("fingerprint")
    distinct_df = stage(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    members = distinct_df.select("*", posexplode(array(*keys)).alias("table", "key"))
    forest = buckets.link_within_tiles(
        buckets.assign_tiles(members, block_size), search.check
    )
    with Scratch(df.sparkSession) as scratch:
        linked_df = stage(
            connected_components(forest.selectExpr("id AS a", "root AS b"), scratch)
        )
    components = distinct_df.join(linked_df, "id", "left").select(
        "fingerprint", coalesce("component_id", "id").alias("component_id")
    )
    component_id = when(col("id").isNotNull(), col("component_id")).alias(
        "component_id"
    )
    return df.join(components, "fingerprint", "left").select(
        "id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with their group's smallest id or a null id, preserving all columns.

    Rows with the same id and text are deduplicated. Filtering uses ids only, so a text with a
    unique id is shuffled at most once, and not at all if the dropped ids can be broadcast.
    """
    groups = near_duplicates(documents, shingle_words, search, id_column, text_column)
    keep = bool_or(col(id_column).eqNullSafe(col("component_id"))).alias("stays")
    id_stats = groups.groupBy(col(id_column).alias("id")).agg(
        keep, F.count("*").alias("n_rows")
    )
    duplicate_ids = stage(
        id_stats.filter("NOT stays OR n_rows > 1").select("id", "stays")
    )

    nested_df = documents.select(struct("*").alias("row"))
    id_matches = col("row")[id_column].cast("long").eqNullSafe(col("id"))
    unique_df = nested_df.join(duplicate_ids, id_matches, "left_anti").select("row.*")
    if duplicate_ids.filter("stays").isEmpty():
        return unique_df
    dup_df = nested_df.join(
        duplicate_ids.filter("stays"), id_matches, "left_semi"
    ).select("row.*")
    return unique_df.union(dup_df.dropDuplicates([id_column, text_column]))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    words: list[bytes] = []
    too_short = True
    for chunk in chunk_text(text):
        words += chunk.lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            words, too_short = words[len(words) - length + 1 :], False
    if words and too_short:
        yield iter([b" ".join(words)])


def _to_signed_int64(value: int) -> int:
    return value - (value >> BITS - 1 << BITS)
