"""Pre-tokenization for byte-level BPE vocabularies.

Pre-tokens are the matches of :data:`SPLIT_PATTERN`. Whether one starts at a character depends only
on the classes of a few neighbouring characters, so splitting is vectorised over a whole chunk.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from leadlake.llm.batches import TextBuffer, pack, concat_ranges

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, OTHER, LETTER, NUMBER, SPACE = range(5)
KIND_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}


def vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class PreTokenizer:
    """Splits valid UTF-8 into pre-tokens. Each of ``special_tokens`` forms a single pre-token."""

    def __init__(self, special_tokens: Sequence[str] = ()):
        self._special = [token.encode() for token in special_tokens]
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def split(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and each text's offsets into that array."""
        code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), np.uint32)
        is_leading_byte = np.frombuffer(texts.data + b" ", np.uint8) & 0xC0 != 0x80
        byte_offsets = np.flatnonzero(is_leading_byte)
        text_boundaries = np.searchsorted(byte_offsets, texts.offsets)
        special_starts, special_ends = np.searchsorted(
            byte_offsets, self._special_spans(texts)
        )

        is_boundary = np.zeros(len(byte_offsets), np.bool_)
        is_boundary[np.concatenate([text_boundaries, special_starts, special_ends])] = (
            True
        )
        is_start = self._starts(code_points, is_boundary)
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        split_indices = np.flatnonzero(is_start)
        pretokens = pack(
            np.frombuffer(texts.data, np.uint8), byte_offsets[split_indices]
        )
        return pretokens.dictionary_encode(), np.searchsorted(
            split_indices, text_boundaries
        )

    def _starts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts. Matches and lookaheads never cross a boundary."""
        char_classes = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word; a plain space joins the word.
        before_word = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= before_word
        is_start[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with the tokenizer's Unicode tables, as Python's differ in version."""
        char_classes = self._kinds[code_points]
        unseen = np.unique(code_points[char_classes == UNSEEN])
        if not len(unseen):
            return char_classes
        self._kinds[unseen] = OTHER
        characters = "".join(map(chr, unseen))
        for char_class, pattern in KIND_PATTERNS.items():
            matching_chars = normalizers.Replace(
                Regex(f"[^{pattern}]"), ""
            ).normalize_str(characters)
            self._kinds[list(map(ord, matching_chars))] = char_class
        return self._kinds[code_points]

    def _special_spans(self, texts: TextBuffer) -> np.ndarray:
        """Return start and end byte offsets of special tokens, using leftmost-longest matching."""
        matches = []
        for token in self._special:
            start = -1
            while (start := texts.data.find(token, start + 1)) >= 0:
                if texts.owners(start) == texts.owners(start + len(token) - 1):
                    matches.append((start, start + len(token)))
        spans = []
        for start, end in sorted(matches, key=lambda span: (span[0], -span[1])):
            if not spans or start >= spans[-1][1]:
                spans.append((start, end))
        return np.array(spans, np.int64).reshape(-1, 2).T
