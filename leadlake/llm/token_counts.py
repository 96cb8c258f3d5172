"""Count tokens without materializing token ids by tokenizing each distinct pre-token only once.

The corpus's distinct pre-tokens are joined to each document's pre-token frequencies in two steps.
A fixed number of the most frequent ones is broadcast. These cover all the hot keys and most of the
rows, so the shuffle join for the rest is small and free of skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    length,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from leadlake.llm.batches import (
    WorkerSingleton,
    TextBuffer,
    iter_chunks,
    segmented_count,
    to_list_array,
    sizes_to_offsets,
    per_text,
    to_struct_array,
    segmented_sum,
    value_counts,
)
from leadlake.llm.documents import valid_utf8_text
from leadlake.llm.pretokens import PreTokenizer
from leadlake.llm.workspace import Workspace, store_result

# Together these limits cap the broadcast at about 7 MB.
COMMON_PRETOKENS = 200_000
MAX_COMMON_PRETOKEN_BYTES = 32

VOCABULARY_CHUNK_BYTES = 2 << 20
FREQUENCIES_SCHEMA = (
    "struct<n_bytes: long, common_tokens: long, "
    "rare: array<struct<pretoken: binary, frequency: long>>>"
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document. Null and empty texts count as 0.

    Counts match the ``tokenizers`` library without added special tokens, truncation or padding.
    As in that library, a special token that appears literally in a text counts as one token.

    Args:
        tokenizer_file: Path to a byte-level tokenizer's JSON file. Only needed on the driver.
    """
    spark = docs.sparkSession
    tokenizer_json, special_tokens = _read_tokenizer(tokenizer_file)
    splitter = WorkerSingleton(spark, PreTokenizer, special_tokens)
    tokenizer = WorkerSingleton(
        spark, lambda json_str: Tokenizer.from_str(json_str), tokenizer_json
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    with Workspace(spark) as workspace:
        partial_counts = texts.select("text").mapInArrow(
            partial(_distinct_pretokens, splitter), "pretoken binary, uses long"
        )
        pretoken_counts = partial_counts.groupBy("pretoken").agg(
            F.sum("uses").alias("uses")
        )
        n_subwords = per_text(
            partial(_count_subword_tokens, tokenizer), "long", col("pretoken")
        )
        vocabulary = workspace.store(pretoken_counts.withColumn("pieces", n_subwords))

        common = WorkerSingleton(spark, _to_dict, _collect_top_pretokens(vocabulary))
        frequencies = per_text(
            partial(_compute_pretoken_frequencies, splitter, common),
            FREQUENCIES_SCHEMA,
            col("text"),
        )
        doc_stats = texts.select("doc_id", frequencies.alias("of")).select(
            "doc_id", "of.*"
        )
        doc_stats = workspace.store(
            doc_stats.withColumn("row_id", monotonically_increasing_id())
        )
        rare_pretokens = doc_stats.select("row_id", inline("rare")).join(
            vocabulary, "pretoken"
        )
        rare_totals = rare_pretokens.groupBy("row_id").agg(
            expr("sum(frequency * pieces) AS rare_tokens")
        )
        return store_result(
            doc_stats.join(rare_totals, "row_id", "left").selectExpr(
                "doc_id",
                "n_bytes",
                "common_tokens + coalesce(rare_tokens, 0) AS n_tokens",
            )
        )


def _read_tokenizer(path: str) -> tuple[str, list[str]]:
    """Return the tokenizer JSON with truncation and padding disabled, and its added token strings."""
    config = json.loads(Path(path).read_text("utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} does not split texts by the plain byte-level pattern")
    counting_config = {**config, "truncation": None, "padding": None}
    return json.dumps(counting_config), [token["content"] for token in added_tokens]


def _distinct_pretokens(
    splitter: WorkerSingleton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_chunks(batches, chunk_bytes=VOCABULARY_CHUNK_BYTES):
        pretokens, _ = splitter.get().split(texts)
        counts = np.bincount(pretokens.indices.to_numpy())
        yield pa.record_batch({"pretoken": pretokens.dictionary, "uses": counts})


def _count_subword_tokens(
    tokenizer: WorkerSingleton, pretokens: TextBuffer
) -> np.ndarray:
    encode = tokenizer.get().encode
    counts = (
        len(encode(pretoken.decode(), add_special_tokens=False))
        for pretoken in pretokens
    )
    return np.fromiter(counts, np.int64, len(pretokens))


def _collect_top_pretokens(vocabulary: DataFrame) -> pa.Table:
    short_pretokens = vocabulary.filter(length("pretoken") <= MAX_COMMON_PRETOKEN_BYTES)
    top_pretokens = (
        short_pretokens.filter("uses > 1").orderBy(desc("uses")).limit(COMMON_PRETOKENS)
    )
    return top_pretokens.select("pretoken", "pieces").toArrow()


def _to_dict(pairs: pa.Table) -> dict[bytes, int]:
    return dict(zip(*(column.to_numpy().tolist() for column in pairs.columns)))


def _compute_pretoken_frequencies(
    splitter: WorkerSingleton, common: WorkerSingleton, texts: TextBuffer
) -> pa.Array:
    """Sum the token counts of each text's common pre-tokens and list the frequencies of the rest."""
    pretokens, offsets = splitter.get().split(texts)
    distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
    n_subwords_by_code = np.fromiter(
        map(common.get().get, distinct, repeat(-1)), np.int64, len(distinct)
    )
    text_keys = np.arange(len(texts) + 1) << 32
    pairs, frequencies = value_counts(
        np.repeat(text_keys[:-1], np.diff(offsets)) | pretokens.indices
    )
    codes = pairs & 0xFFFF_FFFF
    offsets = np.searchsorted(pairs, text_keys)
    n_subwords = n_subwords_by_code[codes]
    is_rare = n_subwords < 0
    rare_pretokens = pretokens.dictionary.take(codes[is_rare])
    rare_frequencies = to_struct_array(
        pretoken=rare_pretokens, frequency=frequencies[is_rare]
    )
    return to_struct_array(
        n_bytes=texts.sizes,
        common_tokens=segmented_sum(n_subwords.clip(min=0) * frequencies, offsets),
        rare=to_list_array(
            rare_frequencies, sizes_to_offsets(segmented_count(is_rare, offsets))
        ),
    )
