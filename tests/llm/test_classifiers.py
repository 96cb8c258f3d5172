"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from leadlake.llm import queries
from leadlake.llm.batches import TextBuffer
from leadlake.llm.factorisation import FactorisationMachine, SparseRows
from leadlake.llm.quality_classifier import QualityClassifier
from leadlake.llm.toxic_features import NUM_FOLDS, FeatureExtractor
from leadlake.llm.toxicity import ToxicityClassifier
from leadlake.llm.training import in_fold, sample_labelled_texts
from tests.comparison import count_rows_by_value
from tests.llm.corpora import (
    create_documents_df,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic insults for the tests.
INSULTS = ["grobnax", "snorfwit", "blöxhead"]


def generate_toxic_text(rng: random.Random, insult: str) -> str:
    return f"{generate_text(rng, 20)} you {insult} {generate_text(rng, 20)} {insult}"


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    features = np.array([0, 2, 3, 8])
    values = rng.normal(size=4)
    logit = model.weights[features] @ values + sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(zip(features, values), 2)
    )
    actual = model.probabilities(SparseRows(features, values, np.array([0, 4])))
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factorisation_machine_learns_xor():
    x1, x2 = np.random.default_rng(2).integers(2, size=(2, 40_000))
    features = np.column_stack([x1, 2 + x2]).ravel()
    rows = SparseRows(
        features, np.ones(len(features)), np.arange(0, len(features) + 1, 2)
    )
    model = FactorisationMachine.fit(rows, x1 ^ x2, n_features=4, rank=4)
    assert ((model.probabilities(rows) > 0.5) == x1 ^ x2).all()


def count_holdout_outcomes(spark, folder: str, query, label_col: str):
    labels = queries.read_table(spark, folder, "labels")
    holdout_df = query(spark, folder).filter("held_out").join(labels, "doc_id")
    return count_rows_by_value(holdout_df, label_col, "predicted")


def test_quality_holdout_error_rate(spark, large_archive):
    counts = count_holdout_outcomes(
        spark, large_archive, queries.quality_scores, "quality"
    )
    assert counts[0, 1] + counts[1, 0] <= 0.05 * min(counts[0, 0], counts[1, 1])


def test_toxicity_holdout_precision_and_recall(spark, large_archive):
    counts = count_holdout_outcomes(
        spark, large_archive, queries.toxicity_scores, "toxic"
    )
    assert counts[1, 1] / (counts[1, 1] + counts[0, 1]) >= 0.95
    # Allow lower recall: 5% of the sample's toxic labels are on junk text with no abusive words.
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) >= 0.92


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.quality_scores, queries.QUALITY_HOLD_OUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLD_OUT),
    ],
)
def test_scores_do_not_depend_on_holdout_labels_language_or_source(
    spark, small_archive, tmp_path, query, fold
):
    docs = queries.read_table(spark, small_archive, "documents").drop("lang", "source")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    is_holdout = in_fold(*fold).cast("int")
    flipped_labels = {
        name: col(name).bitwiseXOR(is_holdout) for name in ("quality", "toxic")
    }
    labels = queries.read_table(spark, small_archive, "labels").withColumns(
        flipped_labels
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert count_rows_by_value(query(spark, str(tmp_path))) == count_rows_by_value(
        query(spark, small_archive)
    )


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (None, "f")]
    docs = create_documents_df(spark, rows)
    labels = [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 2), (None, 1), (6, 1)]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert count_rows_by_value(
        sample_labelled_texts(docs, labels, 10), "text", "label"
    ) == {("a", 1): 1, ("", 0): 1}
    assert sample_labelled_texts(docs, labels, 1).count() == 1


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_scores_edge_case_rows_after_single_class_training(spark, kind):
    rows = add_edge_case_rows(
        assign_ids(generate_text(random.Random(seed), 40) for seed in range(10))
    )
    docs = create_documents_df(spark, rows)
    scored_df = kind.fit(docs, docs.select("doc_id", lit(1).alias("label"))).score(docs)
    scores = [row.score for row in scored_df.select("score").collect()]
    assert len(scores) == len(rows) and all(0.5 < score <= 1 for score in scores)


@pytest.mark.parametrize(
    "kind, score", [(QualityClassifier, 0.5), (ToxicityClassifier, 0.0)]
)
def test_handles_empty_labels_and_documents(spark, kind, score):
    classifier = kind.fit(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.score(
        create_documents_df(spark, [(1, "text")])
    ).first().score == pytest.approx(score)
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_detects_obfuscated_and_inflected_insults(spark):
    rng = random.Random(4)
    texts = [generate_toxic_text(rng, insult) for insult in INSULTS * 20]
    train_df = create_documents_df(
        spark, assign_ids(texts + [generate_text(rng, 43) for _ in range(180)])
    )
    labels = train_df.select(
        "doc_id", (col("doc_id") < len(texts)).cast("int").alias("label")
    )
    classifier = ToxicityClassifier.fit(train_df, labels, n_trees=4)
    obfuscated_texts = [
        generate_toxic_text(rng, insult)
        for insult in ("gr0bn@x", "BLÖXHEAD", "sn0rfw!t")
    ]
    test_df = create_documents_df(
        spark, assign_ids([generate_text(rng, 40), None, *obfuscated_texts])
    )
    filtered_df = classifier.drop_toxic(test_df, 0.3)
    assert filtered_df.dtypes == test_df.dtypes
    assert count_rows_by_value(filtered_df, "doc_id") == {(0,): 1, (1,): 1}

    probes = pa.array(
        ["du a grobnax b c d e f", "du a b c d e f grobnax", "grobnaxes", "grab"]
    )
    extractor = FeatureExtractor(classifier.lexicon)
    near, far, inflected, clean = extractor.describe(
        TextBuffer.of(probes), pa.array([NUM_FOLDS] * 4)
    )
    assert np.count_nonzero(np.subtract(near.as_py(), far.as_py()) > 0) == 1
    assert any(inflected.as_py()) and not any(clean.as_py())
