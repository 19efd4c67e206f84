"""A document-level text quality classifier.

Word vectors are trained on the full corpus without labels. Each document's vectors are pooled and
fed to a small neural network that outputs a calibrated probability. Text is the only model input.
"""

from dataclasses import asdict, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from hazelake.llm.network import Network, fit_network
from hazelake.llm.staging import low_footprint_conf, stage
from hazelake.llm.word_vectors import fit_word_vectors, pool_word_vectors
from hazelake.sources.scratch import Scratch


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. Size depends only on hyperparameters (~8 MB by default)."""

    vectors: np.ndarray
    network: Network

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        buffer = BytesIO()
        np.savez(buffer, vectors=self.vectors, **asdict(self.network))
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        arrays = dict(np.load(BytesIO(spark.read.parquet(path).first()["arrays"])))
        return cls(arrays.pop("vectors"), Network(**arrays))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 30_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents and the classifier on the labeled ones.

    The classifier uses at most ``max_examples`` documents, sampled by a hash of their id. Labels
    other than 0 and 1, and labels with no matching document, are ignored. Examples are deduplicated
    by id, keeping the lowest label. If either class is missing, every document scores the smoothed
    positive rate, which is 0.5 when there are no labels.
    """
    texts_df = documents.select(
        col(id_column).alias("id"), col(text_column).cast("binary").alias("text")
    )
    spark = documents.sparkSession
    with low_footprint_conf(spark):
        vectors = fit_word_vectors(texts_df.select("text"), seed=seed)
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(batch, broadcast_vectors.value).astype(np.float32)),
            pa.list_(pa.float32()),
        )

    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    with Scratch(spark) as scratch, low_footprint_conf(spark):
        sampled_df = _sample_by_hash(
            stage(labels_df.join(texts_df, "id", "left_semi"), scratch),
            max_examples,
            seed,
        )
        training_df = texts_df.join(broadcast(sampled_df), "id")
        training_df = training_df.withColumn(
            "x", arrow_udf(extract_features, "array<float>")("text")
        )
        examples = training_df.groupBy("draw", "label").agg(F.max("x").alias("x"))
        examples = examples.toArrow().sort_by("draw")

    n_features = pool_word_vectors(pa.array([], pa.binary()), vectors).shape[1]
    features = (
        examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    network = fit_network(features, examples["label"].to_numpy(), hidden_units, seed)
    return QualityModel(vectors, network)


def with_scores(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that the text is high quality.

    Rows are scored independently, without a shuffle. Null and empty texts get the same score as a
    text with no words.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score_batch(batch: pa.Array) -> pa.Array:
        # Round off floating-point noise, which depends on how the matrix product is batched.
        return pa.array(
            network.probabilities(
                pool_word_vectors(batch, broadcast_vectors.value)
            ).round(10)
        )

    score = arrow_udf(score_batch, "double")(col(text_column).cast("binary"))
    return documents.withColumn(output, score)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns and duplicates."""
    nested_df = documents.select(struct("*").alias("row"))
    scored_df = with_scores(nested_df, model, f"row.`{text_column}`")
    return scored_df.filter(col("score") >= min_score).select("row.*")


def _sample_by_hash(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest id hash (``draw``), prefiltering before sorting."""
    fraction = (2 * limit + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("draw", xxhash64(lit(seed), "id"))
    return (
        hashed_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(limit)
    )
