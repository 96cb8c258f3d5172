"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import xxhash

from leadlake.llm.batches import TextBuffer, make_byte_class, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(128, 256))
LETTERS = string.ascii_letters.encode() + NON_ASCII
NON_WHITESPACE = make_byte_class(set(range(256)) - set(WHITESPACE))
LETTER_OR_DIGIT = make_byte_class(LETTERS + string.digits.encode())
UPPERCASE = make_byte_class(string.ascii_uppercase.encode())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are rare and faster to hash individually.
MAX_VECTORIZED_SPAN_BYTES = 160


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on all input bits."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)
    hashes = mix(
        sizes.astype(np.uint64) * GOLDEN_RATIO_64
        ^ blocks[starts] & LOW_BYTE_MASKS[sizes.clip(max=8)]
    )
    pending = np.flatnonzero((sizes > 8) & (sizes <= MAX_VECTORIZED_SPAN_BYTES))
    offset = 8
    while len(pending):
        remaining_bytes = sizes[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset]
            & LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
        )
        hashes[pending] = mix(hashes[pending] ^ next_blocks)
        pending = pending[remaining_bytes > 8]
        offset = offset + 8
    for i in np.flatnonzero(sizes > MAX_VECTORIZED_SPAN_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


class Words:
    """Word tokens: maximal runs of bytes marked by ``word_mask``, split at text boundaries.

    Attributes:
        starts, ends: The byte range of each word in ``data``.
        offsets: Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
        counts: The number of words in each text.
        hashes: The hash of each word.
    """

    def __init__(self, texts: TextBuffer, word_mask: np.ndarray):
        prev_in_word = np.append(False, word_mask)
        curr_in_word = np.append(word_mask, False)
        continues_word = prev_in_word & curr_in_word
        continues_word[texts.offsets] = False
        self.data = texts.data
        self.starts = np.flatnonzero(curr_in_word & ~continues_word)
        self.ends = np.flatnonzero(prev_in_word & ~continues_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_spans(self.data, self.starts, self.ends - self.starts)

    @classmethod
    def of(cls, texts: TextBuffer, word_bytes: bytes) -> Words:
        return cls(texts, texts.mask(word_bytes))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hash_runs(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each of the given word indices."""
        hashes = self.hashes[start_indices]
        for offset in range(1, length):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + self.hashes[offset:][
                start_indices
            ]
        return hashes

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every ``length``-word shingle."""
        counts = (self.counts - length + 1).clip(min=0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        return (
            np.repeat(np.arange(len(counts)), counts),
            start_indices,
            self.hash_runs(start_indices, length),
        )


class FingerprintIndex:
    """A sorted set of hashes with a bitmap prefilter, for batch lookups that mostly miss."""

    SCREEN_BITS = 20

    def __init__(self, sorted_hashes: np.ndarray):
        self._members = sorted_hashes
        self._screen = np.zeros(1 << self.SCREEN_BITS, np.bool_)
        self._screen[self._cells(sorted_hashes)] = True

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._screen) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in ``hashes`` and in the index."""
        candidates = np.flatnonzero(self._screen[self._cells(hashes)])
        positions = np.searchsorted(self._members, hashes[candidates]).clip(
            max=len(self._members) - 1
        )
        is_match = self._members[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
