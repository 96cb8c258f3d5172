"""Test the output columns and digests of the predefined queries on the sample corpus."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlake.llm import queries, statements
from tests.comparison import assert_rows, assert_same_table
from tests.llm import test_decontamination, test_suffix_dedup, test_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS


def read_rows(archive_dir: str, table_name: str, key: str) -> list[tuple]:
    rows = pq.read_table(f"{archive_dir}/{table_name}.parquet").to_pylist()
    return [(row[key], row["text"]) for row in rows]


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.fixture
def rows(small_archive) -> list[tuple]:
    return read_rows(small_archive, "documents", "doc_id")


def test_repeated_bytes(spark, small_archive, rows):
    expected = []
    for doc_id, spans, kept_bytes in test_suffix_dedup.brute_force(rows, 400):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256_hex(kept_bytes),
            )
        )
    assert_rows(queries.repeated_bytes(spark, small_archive), expected)


def test_encoding_round_trip(spark, small_archive, rows):
    _, reference = test_tokens.production_encoders()
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(token_ids.tobytes()),
                sha256_hex(text.encode()),
            )
        )
    assert_rows(queries.encoding_round_trip(spark, small_archive), expected)


def test_benchmark_overlap(spark, small_archive, rows):
    items = read_rows(small_archive, "benchmark", "item_id")
    expected = [
        (
            *counts,
            len(matched_ids),
            sha256_hex(",".join(sorted(map(str, matched_ids))).encode()),
            contaminated,
        )
        for *counts, contaminated, matched_ids in test_decontamination.compute_expected(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, small_archive), expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.near_copy_groups, statements.NEAR_DUPLICATE_GROUPS, id="near copies"
        ),
        pytest.param(
            queries.benchmark_overlap, statements.BENCHMARK_OVERLAP, id="benchmark"
        ),
    ],
)
def test_query_matches_duckdb_reference(
    spark, small_archive, tmp_path, query, statement
):
    with duckdb.connect() as conn:
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id")):
            sample = pq.read_table(
                f"{small_archive}/{name}.parquet", columns=[key, "text"]
            )
            edge_cases = pa.table(
                {key: range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
            )
            table = pa.concat_tables([sample, edge_cases.cast(sample.schema)])
            pq.write_table(table, tmp_path / f"{name}.parquet")
            conn.register(name, table)
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(query(spark, str(tmp_path)), expected)
