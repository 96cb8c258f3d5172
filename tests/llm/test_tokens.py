"""Test token counts and BPE encoding against the reference tokenizer libraries."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from leadlake.llm import byte_bpe, queries, token_counts
from leadlake.llm.batches import TextBuffer
from leadlake.llm.pretokens import SPLIT_PATTERN, vocabulary_path
from tests.comparison import assert_rows, count_rows_by_value
from tests.llm.corpora import (
    create_documents_df,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'''  \n\t\r\x1c\x85\xa0 stmdSrevl09²Ⅷ!?-é́語😀",
    "'re",
    "'ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def production_encoders() -> tuple[byte_bpe.Encoder, tiktoken.Encoding]:
    ranks = byte_bpe.read_ranks(vocabulary_path(queries.ENCODING_RANKS))
    return byte_bpe.Encoder(ranks), build_reference_encoding(ranks)


def assert_same_ids(
    encoder: byte_bpe.Encoder, reference: tiktoken.Encoding, texts: list[str]
):
    packed_ids = encoder.encode(TextBuffer.of(pa.array(texts, pa.string()))).to_pylist()
    actual = [np.frombuffer(token_ids, "<u4").tolist() for token_ids in packed_ids]
    assert actual == [reference.encode_ordinary(text) for text in texts]


def make_sample_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(20)] + ["a <|endof", "text|> b"]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    return add_edge_case_rows(assign_ids(texts))


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_texts, max_size=4))
def test_token_ids_match_tiktoken_on_edge_cases(texts):
    assert_same_ids(*production_encoders(), texts)


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", max_size=40), max_size=8),
)
def test_backtracking_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert_same_ids(byte_bpe.Encoder(ranks), build_reference_encoding(ranks), texts)


def test_encoding_round_trip_on_edge_cases(spark):
    rows = make_sample_rows()
    encoding = queries.load_encoding(spark)
    reference = production_encoders()[1]
    token_ids = col("token_ids")
    encoded_df = encoding.encode(create_documents_df(spark, rows))
    actual_df = encoded_df.select(
        "doc_id",
        "n_tokens",
        byte_bpe.unpack_token_ids(token_ids),
        encoding.decode(token_ids),
    )
    expected = Counter()
    for doc_id, text in rows:
        expected_ids = tuple(reference.encode_ordinary(text or ""))
        expected[doc_id, len(expected_ids), expected_ids, (text or "").encode()] += 1
    assert (
        Counter((*row[:2], tuple(row[2]), bytes(row[3])) for row in actual_df.collect())
        == expected
    )
    assert encoding.encode(create_documents_df(spark, [])).collect() == []


def test_decode_rejects_unknown_token_id(spark):
    encoding = byte_bpe.ByteBpe(spark, {bytes([byte]): 2 * byte for byte in range(256)})
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1, numPartitions=1).select(
            encoding.decode(lit(b"\1\0\0\0"))
        ).collect()


def test_token_counts_match_reference_on_both_join_paths(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_PRETOKENS", 50)
    rows = make_sample_rows()
    path = vocabulary_path(queries.COUNTING_TOKENIZER)
    reference = Tokenizer.from_file(path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        token_counts.count_tokens(create_documents_df(spark, rows), path),
        [
            (doc_id, len(text.encode()), len(reference.encode(text)))
            for doc_id, text in texts
        ],
    )
    assert not count_rows_by_value(
        token_counts.count_tokens(create_documents_df(spark, []), path)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            create_documents_df(spark, []), vocabulary_path("word_bpe_49k.json")
        )
