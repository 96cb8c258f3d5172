"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from leadlake.functions.frames import create_literal_df
from leadlake.llm.batches import WorkerSingleton, per_text
from leadlake.llm.documents import unwrap_rows, valid_utf8_text, wrap_rows
from leadlake.llm.toxic_features import NUM_FOLDS, FeatureExtractor, learn_lexicon
from leadlake.llm.training import sample_labelled_texts
from leadlake.llm.workspace import Workspace

CALIBRATION_FOLD = 0
TREE_DEPTH = 2
EXAMPLES_PER_TASK = 50_000
# Weight of the raw score in the final score. It breaks ties between equal calibrated scores.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model. Without training data, ``trees`` is None and every score is 0."""

    lexicon: pa.Table
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_trees: int = 16,
        max_rows: int = 20_000,
        max_terms: int = 100_000,
    ) -> ToxicityClassifier:
        """Fit the classifier on ``labels`` (doc_id, label), where 1 means toxic.

        A fifth of the examples is held out from tree training and used for calibration.

        Args:
            max_rows: Maximum number of labelled documents to train on. Texts are not truncated.
            max_terms: Maximum number of terms in the lexicon, which is broadcast.
        """
        spark = docs.sparkSession
        fold = pmod(xxhash64("digest"), lit(NUM_FOLDS))
        with Workspace(spark) as workspace:
            examples = workspace.store(
                sample_labelled_texts(docs, labels, max_rows).withColumn("fold", fold)
            )
            lexicon = learn_lexicon(examples, max_terms)
            features = _build_feature_vector(spark, lexicon, col("fold")).alias(
                "features"
            )
            features_df = workspace.store(
                examples.select("digest", "label", "fold", features)
            )
            train_df = features_df.filter(col("fold") != CALIBRATION_FOLD)
            if not (n_examples := train_df.count()):
                return cls(lexicon)
            # Deterministic partitioning and row order make training reproducible.
            partitioned_df = train_df.repartition(n_examples // EXAMPLES_PER_TASK + 1)
            gbt = GBTClassifier(
                maxIter=n_trees, maxDepth=TREE_DEPTH, maxBins=128, stepSize=0.3, seed=0
            )
            gbt_model = gbt.fit(partitioned_df.sortWithinPartitions("digest"))
            holdout_df = _with_raw_score(
                gbt_model, features_df.filter(col("fold") == CALIBRATION_FOLD)
            )
            # The endpoints keep the curve increasing even if the fold contains only one class.
            endpoints = create_literal_df(
                spark, [(0, 0), (1, 1)], "raw double, label int"
            )
            calibrator = IsotonicRegression(
                featuresCol="raw", predictionCol="calibrated"
            )
            return cls(
                lexicon,
                gbt_model,
                calibrator.fit(holdout_df.select("raw", "label").union(endpoints)),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1. Empty texts are scored too."""
        if self.trees is None:
            return docs.withColumn("score", lit(0.0))
        features_df = wrap_rows(
            docs,
            features=_build_feature_vector(
                docs.sparkSession, self.lexicon, lit(NUM_FOLDS)
            ),
        )
        scored_df = self.calibration.transform(_with_raw_score(self.trees, features_df))
        score = (1 - TIE_BREAK) * col("calibrated") + TIE_BREAK * col("raw")
        return unwrap_rows(scored_df, score=score)

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        scored_df = self.score(wrap_rows(docs, text=col("text")))
        return unwrap_rows(scored_df.filter(col("score") < threshold))


def _build_feature_vector(
    spark: SparkSession, lexicon: pa.Table, lexicon_index: Column
) -> Column:
    extractor = WorkerSingleton(spark, FeatureExtractor, lexicon)
    return array_to_vector(
        per_text(
            lambda texts, lexicon_indices: extractor.get().describe(
                texts, lexicon_indices
            ),
            "array<double>",
            valid_utf8_text(),
            lexicon_index,
        )
    )


def _with_raw_score(model: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return model.transform(features_df).withColumn(
        "raw", vector_to_array(col("probability"))[1]
    )
