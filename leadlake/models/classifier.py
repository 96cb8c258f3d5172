"""Logistic regression on hashed features, shared by the booking score and no-show risk models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, floor, lit, lower

from leadlake.functions.dates import iso_weekday, utc_date, utc_hour
from leadlake.functions.frames import create_literal_df, union_by_name
from leadlake.models.settling import warn_if_not_converged

# Feature hashing keeps model size independent of the campaign count and handles unseen values.
NUM_HASH_FEATURES = 1 << 16
# Precision of the Gaussian prior on each weight (L2). It shrinks rare categories towards the mean.
PRIOR_PRECISION = 8.0
MOST_ITERATIONS = 300
MIN_PROBABILITY = 1e-6


def time_features(timestamp_col: str) -> dict[str, Column]:
    """Return categorical features for a timestamp: a weekend flag and a six-hour bucket, in UTC."""
    return {
        "weekend": iso_weekday(utc_date(timestamp_col)) > 5,
        "day_part": floor(utc_hour(timestamp_col) / 6).cast("string"),
    }


def normalize_category(text: str) -> Column:
    """Trim and lowercase a categorical column."""
    return lower(btrim(text, lit(" \t\u00a0")))


def train(
    examples: DataFrame, features: Sequence[str], label_col: str, path: str
) -> None:
    """Fit and save a model of boolean ``label_col``. String and boolean features are categorical.

    ``examples`` is scanned three times, so it should be materialized or checkpointed.
    """
    train_df = examples.select(*features, col(label_col).cast("double").alias("label"))
    label_counts = dict(train_df.groupBy("label").count().collect())
    missing_labels = [[label] for label in (0.0, 1.0) if label not in label_counts]
    if missing_labels:
        # The fit is undefined without both classes, so add a featureless row for each missing one.
        train_df = union_by_name(
            [
                train_df,
                create_literal_df(
                    examples.sparkSession, missing_labels, "label double"
                ),
            ]
        )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / (sum(label_counts.values()) + len(missing_labels)),
        standardization=False,
        maxIter=MOST_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(_hash_features(train_df, features))
    warn_if_not_converged(
        f"the model of {label_col}", model.summary.totalIterations, MOST_ITERATIONS
    )
    model.write().overwrite().save(path)


def predict(df: DataFrame, features: Sequence[str], path: str, name: str) -> DataFrame:
    """Add the saved model's predicted probability, strictly between 0 and 1, as column ``name``."""
    model = (
        LogisticRegressionModel.load(path).setPredictionCol("").setRawPredictionCol("")
    )
    probability = vector_to_array(col("probability"))[1]
    bounded_probability = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * probability
    return model.transform(_hash_features(df, features)).select(
        *df.columns, bounded_probability.alias(name)
    )


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=[*features], outputCol="features"
    )
    return hasher.transform(df)
