"""Helpers for fitting ML pipelines on numeric feature columns and scoring with saved models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

# Light L2 regularization keeps coefficients finite with collinear features or separable classes.
RIDGE_PENALTY = 1e-3


def build_vector_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build a stage that assembles the feature columns into a ``features`` vector."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def build_sql_transformer(expression: str, output_col: str) -> SQLTransformer:
    """Build a stage that adds a SQL expression as a column and is persisted with the model."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


def fit_binary_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label.

    If the training data does not contain both classes, return a constant model that predicts the
    positive rate, or 0.5 if the data is empty.
    """
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    positive_rate = labelled_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return PipelineModel(
            [
                build_sql_transformer(
                    f"double({0.5 if positive_rate is None else positive_rate})",
                    "chance",
                )
            ]
        )
    stages = [
        build_vector_assembler(feature_cols),
        LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def predict_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability using a saved :func:`fit_binary_classifier` model."""
    scored_df = PipelineModel.load(model_path).transform(df)
    probability = (
        col("chance")
        if "chance" in scored_df.columns
        else vector_to_array("probability")[1]
    )
    return scored_df.select(*df.columns, probability.alias(output_col))
