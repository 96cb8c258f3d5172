"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, length

import corpus_pipeline
from leadlake.llm import queries
from tests.comparison import assert_rows
from tests.llm.corpora import create_documents_df, make_near_duplicate, generate_text


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {i: generate_text(rng, 150) for i in range(90)} | {
        90: None,
        91: "",
        92: generate_text(rng, 50_000),
    }
    toxic = {
        i: f"{generate_text(rng, 70)} grobnax {generate_text(rng, 70)} grobnax"
        for i in range(100, 140)
    }
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 20)
    surrounding_text = {
        200: (f"{generate_text(rng, 80)} 1", "2 end"),
        201: ("start 3", f"4 {generate_text(rng, 80)}"),
    }
    rows = [
        *clean.items(),
        *toxic.items(),
        *((doc_id, passage.join(parts)) for doc_id, parts in surrounding_text.items()),
        (0, clean[0]),
        (300, clean[1]),
        (301, make_near_duplicate(rng, clean[2], 1)),
        (400, f"{generate_text(rng, 100)} {benchmark_text}"),
        (None, "a row without an id"),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic]]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens"]
    rows_without_passage = [
        (doc_id, "".join(parts)) for doc_id, parts in surrounding_text.items()
    ]
    expected_rows = [*clean.items(), *rows_without_passage, rows[-1]]
    decoded = queries.load_encoding(spark).decode(col("token_ids")).cast("string")
    assert_rows(
        result_df.select("doc_id", "text", "n_chars", decoded.alias("decoded")),
        [
            (doc_id, text, None if text is None else len(text), text or "")
            for doc_id, text in expected_rows
        ],
    )


def test_every_stage_handles_empty_input(spark, small_archive):
    empty_df = queries.read_table(spark, small_archive, "documents").filter(
        "doc_id < 0"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, small_archive)
        assert (
            result_df.dtypes[: len(empty_df.dtypes)] == empty_df.dtypes
            and result_df.collect() == []
        ), name
