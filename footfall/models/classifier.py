"""Logistic regression on categorical features, shared by the order and click abuse models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the boolean `label_col` from the categorical `feature_cols`.

    Identical examples are aggregated into one weighted row, so the cost of a solver iteration does
    not depend on the example count. Feature hashing needs no vocabulary and handles unseen values.
    """
    weighted_df = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    # Add one null-feature example per class so the fit is defined even if a class is missing.
    prior_df = examples.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, count)"
    )
    weighted_df = weighted_df.unionByName(prior_df, allowMissingColumns=True).orderBy(
        *feature_cols, "label", "count"
    )
    weighted_df = materialize(weighted_df, "examples")
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        numFeatures=4096,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.005, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
