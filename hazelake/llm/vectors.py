"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, struct

from hazelake.llm.batches import list_lengths


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null or non-finite components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the greatest row for each non-null ``id``, comparing the other columns in order."""
    values = struct(*(name for name in df.columns if name != "id"))
    valid_df = df.filter(col("id").isNotNull())
    return (
        valid_df.groupBy("id")
        .agg(F.max(values).alias("others"))
        .select("id", "others.*")
    )


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Stack vectors into a matrix with one row each, zero-padded to the longest vector."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
