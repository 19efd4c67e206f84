"""From raw documents to a tokenised training mix: filter, deduplicate, mix, encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelake import build_session
from hazelake.llm import mixing, quality, queries, simhash
from hazelake.llm.staging import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, whether or not they are labelled.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together, and all
    columns are preserved.
    """
    return quality.drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash group, keeping one row with the smallest id per group.

    Null and blank texts form one group. Rows with a null id are kept, and all columns are preserved.
    """
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RING)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per use of a document in the curriculum (at most two), in training order.

    Documents without words are excluded. A null source is treated as a separate source. All columns
    are preserved.
    """
    return mixing.expand_in_training_order(
        queries.build_mix_plan(docs, mixing.word_count(col("text")))
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count and the digests of its token ids and decoded text.

    Duplicate rows are kept. Null text is treated as an empty string. Columns other than the id and
    the text are ignored.
    """
    return queries.compute_token_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_and_decode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each stage's output as Parquet.

    An empty input table runs through every stage and produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables).write.parquet(arguments.output)
