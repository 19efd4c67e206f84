"""Corpus operators with production settings, each applied to a full table in a data directory.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url), each as ``<name>.parquet``.
Vocabularies are read from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    row_number,
    sha2,
    sort_array,
)

from hazelake.llm import (
    bpe,
    embedding_dedup,
    licenses,
    mixing,
    packing,
    quality,
    simhash,
    token_shards,
    top_k,
    url_filter,
)
from hazelake.llm.staging import stage
from hazelake.sources.scratch import new_scratch_path

MIN_COSINE = 0.98
SHINGLE_WORDS = 3
RING = simhash.HammingSearch(max_distance=3)
MIN_QUALITY = 0.3
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)
# Phrases that are always reported, even when they occur inside a stronger detection.
BASE_SIGNATURES = (
    licenses.Signature("mit", "name", "MIT LICENSE"),
    licenses.Signature("apache", "name", "APACHE LICENSE"),
    licenses.Signature("gpl", "name", "GENERAL PUBLIC LICENSE"),
)
# Weight schedules, assigned to sources round-robin. Their average weights are 5, 2 and 1: the first
# peaks at the start of training, the second in the middle, and the third at the end.
SCHEDULES = ((7.0, 5.0, 3.0), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))
MIX_BUDGET, MAX_EPOCHS = 1.5, 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicates and group within its label (cosine similarity >= 0.98)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(embeddings, MIN_COSINE, within="label")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, RING
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return compute_token_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict. Unmatched URLs are allowed."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.with_scores(documents, train_quality_model(documents, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise base signature matches and list all detected licences for each document."""
    signatures = [*BASE_SIGNATURES, *licenses.get_standard_signatures()]
    scanned = licenses.detect_licenses(
        read_table(spark, data_dir, "documents"), signatures
    )
    base_matches = F.filter("detections", lambda x: x["rule"] < len(BASE_SIGNATURES))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position range, ordered by first position."""
    documents = read_table(spark, data_dir, "documents")
    size = mixing.word_count(col("text")).alias("size")
    plan = build_mix_plan(
        stage(documents.select("doc_id", "source", size)), col("size")
    )
    n_sampled = (col("size") * F.size("positions")).alias("taken")
    mix_df = plan.select(
        "row.doc_id", "size", "source_size", "target", n_sampled, "positions"
    )
    first_position = array_min("positions").alias("first_position")
    last_position = array_max("positions").alias("last_position")
    mix_df = mix_df.select("*", first_position, last_position).drop("positions")
    return mix_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for vectors with ids divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k.search(embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10)


def training_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return a digest of each slot's stored bytes."""
    folder = new_scratch_path(spark, "shards")
    encoding = packing.load_encoding(
        _tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    layout = token_shards.write_shards(
        read_table(spark, data_dir, "documents"), encoding, folder
    )
    digests = token_shards.read_sequences(spark, folder).select(
        "slot",
        expr(f"slot DIV {layout.sequences_per_shard}").alias("shard"),
        (col("slot") % layout.sequences_per_shard * layout.stride).alias("byte_offset"),
        sha2("tokens", 256).alias("tokens_sha256"),
    )
    # Force a sort-merge join: Spark cannot estimate the shard data's size and would broadcast it.
    return digests.hint("merge").join(token_shards.read_index(spark, folder), "slot")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labels in ``data_dir``, holding out about 20% of them."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit(documents, labels.filter(~_is_held_out()))


def build_mix_plan(documents: DataFrame, size: Column) -> DataFrame:
    """Plan the mix, assigning schedules round-robin to sources in code point order, nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(list(schedule)) for schedule in SCHEDULES))[
        index % len(SCHEDULES)
    ]
    schedules = documents.select("source").distinct().withColumn("weights", weights)
    return mixing.plan_mix(documents, schedules, size, MIX_BUDGET, MAX_EPOCHS)


def compute_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    vocabulary = bpe.Vocabulary.from_file(
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return bpe.encode(
        documents, vocabulary, ["n_tokens", "packed_ids", "decoded"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(hash_bucket == 0, lit(True))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
