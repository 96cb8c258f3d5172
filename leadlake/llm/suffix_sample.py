"""Sample enough suffixes to detect every duplicate substring of a given length.

Each *stretch* (a fixed-length run of byte k-grams) selects the position of its smallest k-gram, its
*minimizer* (Schleimer et al., "Winnowing", 2003). Selection depends only on content, so equal strings
split at the same positions into equal *phrases*. A *window* is a substring of the match length. Its
*anchor* is the minimizer of its first stretch, and a fixed-length *core* always starts there:

    |<------------------------- window ------------------------->|
    |<-- head -->|<---------------- core ---------------->|<tail>|
                 ^anchor      ^       ^           ^       (phrase boundaries)

If a window is duplicated, the suffix at its anchor thus shares a core with another sampled suffix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leadlake.llm.batches import TextBuffer, run_start_mask
from leadlake.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_spans,
)

MIN_WINDOW_BYTES = 8
POSITION_MASK = np.uint64(0xFFFF_FFFF)
# Stretches processed per block. This fits in the CPU cache and bounds memory for any text size.
BLOCK_SIZE = 1 << 15


class Suffixes(NamedTuple):
    """Sampled suffixes of a chunk of texts, in text order. Positions are relative to the chunk."""

    owner: np.ndarray
    number: np.ndarray
    position: np.ndarray
    phrase_bytes: np.ndarray
    core_phrases: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    def phrase_hashes(self, texts: TextBuffer) -> np.ndarray:
        return hash_spans(texts.data, self.position, self.phrase_bytes).view(np.int64)


class SuffixSampler:
    """Minimizer-based sampler that selects about six suffixes per ``window`` bytes."""

    def __init__(self, window: int):
        if window < MIN_WINDOW_BYTES:
            raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
        self.window = window
        self.grams_in_stretch = window // 3
        self.gram = min(8, window // 4)
        self.stretch = self.grams_in_stretch + self.gram - 1
        self.head_and_tail = self.grams_in_stretch - 1
        self.core = window - self.head_and_tail

    def of(self, texts: TextBuffer) -> Suffixes:
        """Sample suffixes, each with its index in its text and the starts of the windows it anchors."""
        positions, first_starts = self._minimizers(texts.data)
        last_starts = np.append(first_starts[1:] - 1, len(texts.data))[: len(positions)]
        text_indices = texts.owners(positions)
        text_ends = texts.offsets[text_indices + 1]
        first_starts = np.maximum(first_starts, texts.offsets[text_indices])
        last_starts = np.minimum(last_starts, text_ends - self.stretch)
        within_text = first_starts <= last_starts
        positions, first_starts, last_starts, text_indices, text_ends = (
            values[within_text]
            for values in (
                positions,
                first_starts,
                last_starts,
                text_indices,
                text_ends,
            )
        )
        last_core_stretch = np.minimum(positions + self.core, text_ends) - self.stretch
        last_core_minimizer = (
            np.searchsorted(first_starts, last_core_stretch, "right") - 1
        )
        # The last minimizer of a text only ends a phrase, so it is not sampled.
        sampled = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        return Suffixes(
            owner=text_indices[sampled],
            number=sampled - np.searchsorted(text_indices, text_indices[sampled]),
            position=positions[sampled],
            phrase_bytes=positions[sampled + 1] - positions[sampled] + self.gram,
            core_phrases=last_core_minimizer[sampled] - sampled,
            first_window=first_starts[sampled],
            last_window=np.minimum(last_starts, text_ends - self.window)[sampled],
        )

    def _minimizers(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each minimizer's position and the start of the first stretch that selects it.

        Ties go to the leftmost k-gram.
        """
        grams = sliding_uint64(data)[: max(0, len(data) - self.gram + 1)]
        block_results = [np.empty((2, 0), np.int64)]
        for start in range(0, len(data) - self.stretch + 1, BLOCK_SIZE):
            block = (
                grams[start : start + BLOCK_SIZE + self.grams_in_stretch - 1]
                & LOW_BYTE_MASKS[self.gram]
            )
            gram_positions = np.arange(start, start + len(block), dtype=np.uint64)
            minima = block * GOLDEN_RATIO_64 & ~POSITION_MASK | gram_positions
            width = 1
            while step := min(width, self.grams_in_stretch - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width += step
            run_starts = np.flatnonzero(run_start_mask(minima))
            block_results.append(
                [
                    (minima[run_starts] & POSITION_MASK).view(np.int64),
                    run_starts + start,
                ]
            )
        positions, first_starts = np.concatenate(block_results, axis=1)
        is_first = run_start_mask(positions)
        return positions[is_first], first_starts[is_first]
