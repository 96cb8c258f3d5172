"""Text quality scoring with a factorisation machine over word, structure and metadata features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from leadlake.llm.batches import (
    WorkerSingleton,
    TextBuffer,
    make_byte_class,
    segmented_count,
    to_list_array,
    sizes_to_offsets,
    per_text,
    run_start_mask,
    to_struct_array,
    value_counts,
)
from leadlake.llm.documents import valid_utf8_text
from leadlake.llm.factorisation import FactorisationMachine, SparseRows
from leadlake.llm.quality_rules import compute_text_metrics
from leadlake.llm.training import sample_labelled_texts
from leadlake.llm.words import UPPERCASE, LETTER_OR_DIGIT, NON_WHITESPACE, Words

# Feature layout: hashed words, hashed metadata values, text statistics and a bias term.
WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
N_STATISTICS = 13
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS + 1
# Statistics are clipped to this many standard deviations from the mean.
MAX_Z_SCORE = 6

DIGIT = make_byte_class(string.digits.encode())
CLAUSE_MARK = make_byte_class(b".,;:")
EMPHASIS_MARK = make_byte_class(b"!?")
LINE_BREAK = make_byte_class(b"\n")

TEXT_FEATURES_SCHEMA = (
    "struct<buckets: array<int>, weights: array<float>, statistics: array<float>>"
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted, fixed-size model. ``standard`` holds the statistics' means and standard deviations."""

    machine: FactorisationMachine
    standard: np.ndarray
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        rank: int = 4,
        max_rows: int = 10_000,
    ) -> QualityClassifier:
        """Train on ``labels`` (doc_id, label), where 1 is good. With no labels, all scores are 0.5.

        Args:
            metadata: Column expressions used as categorical features. Null is its own category.
            rank: The number of latent factors per feature.
            max_rows: The maximum number of labelled documents to train on. Spark extracts features
                from their full texts, and only the features are collected to the driver.
        """
        sample = sample_labelled_texts(
            docs, labels, max_rows, categories=_hash_metadata_features(metadata)
        )
        features_column = per_text(
            _extract_text_features, TEXT_FEATURES_SCHEMA, col("text")
        ).alias("description")
        examples = sample.select(
            "digest", "label", "categories", features_column
        ).toArrow()
        # Row order is nondeterministic, so sort to make training reproducible.
        _, targets, categories, text_features = (
            column.combine_chunks() for column in examples.sort_by("digest").columns
        )
        scaler = _fit_scaler(_get_statistics_matrix(text_features))
        feature_rows = _build_feature_rows(text_features, categories, scaler)
        model = FactorisationMachine.fit(
            feature_rows, targets.to_numpy(), N_FEATURES, rank
        )
        return cls(model, scaler, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1. Empty texts are scored too."""
        spark, model_params, scaler = (
            docs.sparkSession,
            vars(self.machine),
            self.standard,
        )
        model = WorkerSingleton(
            spark, lambda params: FactorisationMachine(**params), model_params
        )

        def predict_proba(texts: TextBuffer, categories: pa.Array) -> np.ndarray:
            feature_rows = _build_feature_rows(
                _extract_text_features(texts), categories, scaler
            )
            return model.get().probabilities(feature_rows)

        scores = per_text(
            predict_proba,
            "double",
            valid_utf8_text(),
            _hash_metadata_features(self.metadata),
        )
        return docs.withColumn("score", scores)


def _hash_metadata_features(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(i), value) for i, value in enumerate(metadata)]
    feature_indices = [
        WORD_BUCKETS + pmod(hash_value, lit(METADATA_BUCKETS)) for hash_value in hashes
    ]
    return array(*feature_indices).cast("array<int>")


def _extract_text_features(texts: TextBuffer) -> pa.Array:
    """Return each text's hashed bag of words (log-scaled, L2-normalised) and structure statistics."""
    words = Words.of(texts.ascii_lower(), LETTER_OR_DIGIT)
    whitespace_words = Words.of(texts, NON_WHITESPACE)
    word_text_indices = words.owners()
    keys, counts = value_counts(
        word_text_indices * WORD_BUCKETS + words.hashes.view(np.int64) % WORD_BUCKETS
    )
    text_indices, buckets = np.divmod(keys, WORD_BUCKETS)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    log_counts = np.log1p(counts)
    weights = (
        log_counts / np.sqrt(np.bincount(text_indices, log_counts**2))[text_indices]
    )

    metrics = compute_text_metrics(texts, whitespace_words)
    n_words = whitespace_words.counts.clip(min=1)
    n_bytes = texts.sizes.clip(min=1)
    n_consecutive_repeats = segmented_count(
        ~run_start_mask(word_text_indices, words.hashes), words.offsets
    )
    rates = [
        metrics["word_chars"] / n_words,
        metrics["n_symbols"] / n_words,
        metrics["n_dup_lines"] / n_words,
        metrics["n_repeat_words"] / n_words,
        n_consecutive_repeats / n_words,
        np.diff(offsets) / n_words,
        np.bincount(text_indices, counts * (counts - 1.0), len(texts))
        / words.counts.clip(min=1) ** 2,
        *(
            texts.count(byte_class) / n_words
            for byte_class in (CLAUSE_MARK, EMPHASIS_MARK, LINE_BREAK)
        ),
        *(texts.count(byte_class) / n_bytes for byte_class in (UPPERCASE, DIGIT)),
    ]
    statistics = np.column_stack(
        [np.log1p(whitespace_words.counts), *np.sqrt(rates)]
    ).astype(np.float32)
    return to_struct_array(
        buckets=to_list_array(buckets.astype(np.int32), offsets),
        weights=to_list_array(weights.astype(np.float32), offsets),
        statistics=to_list_array(
            statistics.ravel(), np.arange(len(texts) + 1) * N_STATISTICS
        ),
    )


def _get_statistics_matrix(text_features: pa.Array) -> np.ndarray:
    return (
        text_features.field("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
    )


def _fit_scaler(statistics: np.ndarray) -> np.ndarray:
    if not len(statistics):
        return np.array([np.zeros(N_STATISTICS), np.ones(N_STATISTICS)])
    return np.array([statistics.mean(axis=0), statistics.std(axis=0).clip(min=1e-3)])


def _build_feature_rows(
    text_features: pa.Array, categories: pa.Array, scaler: np.ndarray
) -> SparseRows:
    """Build sparse rows of word features followed by metadata, scaled statistics and the bias."""
    n_rows, (means, stddevs) = len(text_features), scaler
    z_scores = (_get_statistics_matrix(text_features) - means) / stddevs
    z_scores = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)
    metadata_indices = (
        categories.flatten().to_numpy().reshape(n_rows, -1 if n_rows else 0)
    )
    dense_indices = np.tile(
        np.arange(WORD_BUCKETS + METADATA_BUCKETS, N_FEATURES), (n_rows, 1)
    )
    feature_indices = np.hstack([metadata_indices, dense_indices])
    values = np.hstack(
        [np.ones(metadata_indices.shape), z_scores, np.ones((n_rows, 1))]
    )

    buckets = text_features.field("buckets")
    weights = text_features.field("weights")
    sizes = buckets.value_lengths().to_numpy()
    insert_positions = np.repeat(np.cumsum(sizes), feature_indices.shape[1])
    return SparseRows(
        np.insert(
            buckets.flatten().to_numpy(), insert_positions, feature_indices.ravel()
        ),
        np.insert(weights.flatten().to_numpy(), insert_positions, values.ravel()),
        sizes_to_offsets(sizes + feature_indices.shape[1]),
    )
