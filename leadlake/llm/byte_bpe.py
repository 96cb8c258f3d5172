"""Byte-level BPE encoding and decoding, using a longest-match encoder with backtracking.

Two tokens are *compatible* if applying BPE merges to their concatenated bytes yields the same two
tokens. A string's BPE encoding is its only tokenisation in which all adjacent tokens are compatible
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore tries
tokens from longest to shortest and backtracks at dead ends. Dead ends are memoised, so the running
time is linear in the pre-token length, unlike merge-based encoding.
"""

from __future__ import annotations

import base64
import math
from array import array
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leadlake.llm.batches import (
    WorkerSingleton,
    TextBuffer,
    to_list_array,
    pack,
    per_text,
    unpack,
)
from leadlake.llm.documents import unwrap_rows, valid_utf8_text, wrap_rows
from leadlake.llm.pretokens import PreTokenizer

ID_TYPE = np.dtype("<u4")
# Per-worker LRU cache sizes. These affect performance only, not results.
PRETOKEN_CACHE_SIZE = 1 << 18
PAIR_CACHE_SIZE = 1 << 18


class ByteBpe:
    """A byte-level BPE tokeniser for Spark columns. A token's vocabulary rank is its ID.

    IDs are packed into binary values as little-endian unsigned 32-bit integers, ready to be written
    to training shards.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self._encoder = WorkerSingleton(spark, Encoder, ranks)
        self._tokens = WorkerSingleton(spark, _tokens_by_id, ranks)

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        return cls(spark, read_ranks(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens.

        There are no special tokens. Merges of equal rank are applied leftmost first.
        """
        encoder = self._encoder
        ids = per_text(
            lambda texts: encoder.get().encode(texts), "binary", valid_utf8_text()
        )
        n_tokens = expr(f"length(ids) DIV {ID_TYPE.itemsize}")
        return unwrap_rows(
            wrap_rows(docs, ids=ids), token_ids=col("ids"), n_tokens=n_tokens
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode packed IDs to bytes. Null decodes to empty bytes; an unknown ID fails the job."""
        return per_text(partial(_decode, self._tokens), "binary", token_ids)


def unpack_token_ids(token_ids: Column) -> Column:
    """Convert packed token IDs to an array of integers."""

    def unpack_chunk(packed: TextBuffer) -> pa.Array:
        ids = np.frombuffer(packed.data, ID_TYPE).astype(np.int64)
        return to_list_array(ids, packed.offsets // ID_TYPE.itemsize)

    return per_text(unpack_chunk, "array<long>", token_ids)


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """Per-worker BPE encoder. Bytes are stored as Latin-1 strings for the Aho-Corasick automaton."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # Matches ending at a position in the reversed text are tokens starting there in the original.
        self._backwards = ahocorasick.Automaton()
        for token in self._ranks:
            self._backwards.add_word(token[::-1], token)
        self._backwards.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._splitter = PreTokenizer()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._merges_back_to)
        self._packed_ids = lru_cache(PRETOKEN_CACHE_SIZE)(self._encode_pretoken)

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Return the packed token IDs for each text."""
        pretokens, offsets = self._splitter.split(texts)
        unique_pretokens = pretokens.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._packed_ids, unique_pretokens)), pa.binary())
        ids, id_offsets = unpack(encoded.take(pretokens.indices), np.uintc)
        return pack(ids.astype(ID_TYPE, copy=False), id_offsets[offsets])

    def _encode_pretoken(self, pretoken: bytes) -> bytes:
        text = pretoken.decode("latin-1")
        tokens = [text] if text in self._ranks else self._backtrack(text)
        return array("I", map(self._ranks.get, tokens)).tobytes()

    def _backtrack(self, text: str) -> list[str]:
        # Matches are yielded longest first. Positions count from the end, so -1 is past the last byte.
        longest_matches = dict(reversed(list(self._backwards.iter(text[::-1]))))
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        # With the empty sentinel on the left, the check tests whether merges can produce the token.
        tokens = [""]
        dead_ends = set()
        pos = len(text) - 1
        token = longest_matches[pos]
        while True:
            next_pos = pos - len(token)
            if next_pos not in dead_ends and is_compatible(tokens[-1], token):
                tokens.append(token)
                if next_pos < 0:
                    return tokens[1:]
                pos, token = next_pos, longest_matches[next_pos]
            elif not (token := next_shorter[token]):
                dead_ends.add(pos)
                token = tokens.pop()
                pos += len(token)

    def _merges_back_to(self, left: str, right: str) -> bool:
        """Return whether BPE merges reproduce both tokens without crossing their boundary."""
        get_rank = self._ranks.get
        parts = list(left + right)
        n_left_parts = len(left)
        ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            i = ranks.index(min_rank)
            if i == n_left_parts - 1:
                return False
            n_left_parts -= i < n_left_parts
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return len(parts) == 1 + bool(left)

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode(tokens: WorkerSingleton, packed: TextBuffer) -> pa.Array:
    token_bytes = tokens.get().take(np.frombuffer(packed.data, ID_TYPE))
    if token_bytes.null_count:
        raise IndexError("an id is not in the vocabulary")
    data, offsets = unpack(token_bytes, np.uint8)
    return pack(data, offsets[packed.offsets // ID_TYPE.itemsize])
