"""Line- and paragraph-level deduplication that keeps the first occurrence of each unit.

Duplicated text can start and end inside otherwise unique lines. To detect it, *passages* (a few
consecutive whole sentences) and *windows* (a fixed number of consecutive words) can also be hashed
as units.

A window starts at every word, so windows are compared in two stages. A window's *anchor* is the
minimum hash of its shorter n-grams (Schleimer et al., "Winnowing", 2003). Adjacent windows with
the same anchor form a *stretch*, a span that is hashed as one unit. Identical windows have the same
anchor, so they occur either in identical stretches or in different stretches that share an anchor.
Only the latter are split into individual windows.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from leadlake.llm import spans
from leadlake.llm.batches import (
    TextBuffer,
    make_byte_class,
    to_list_array,
    sizes_to_offsets,
    per_text,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    value_counts,
)
from leadlake.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from leadlake.llm.words import Words, mix
from leadlake.llm.workspace import CorpusWorkspace, store_result
from leadlake.operators.lookup import lookup_join
from leadlake.operators.numbering import with_global_row_number
from leadlake.operators.skew import find_hot_keys_from_counts

SEPARATORS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+"),
}
# Starting every alternative with a literal lets the regex engine skip other bytes quickly.
SENTENCE_ENDS = [
    *(rf"""\{mark}["')\]]?\s+""" for mark in ".!?"),
    *(rf"{mark}\s*" for mark in "。！？"),
]
SENTENCE_END = re.compile("|".join(SENTENCE_ENDS).encode())
UNICODE_WHITESPACE = re.compile(
    "|".join(filter(str.isspace, map(chr, range(128, 1 << 16)))).encode()
)
NON_WHITESPACE = make_byte_class(
    byte for byte in range(256) if byte >= 128 or not chr(byte).isspace()
)
NON_NEWLINE = make_byte_class(set(range(256)) - set(b"\n"))

# Duplicates of a unit are removed only if it occurs at least `needed` times.
UNITS_SCHEMA = "array<struct<high: long, low: long, start: long, size: long, anchor: long, needed: long>>"
DIGEST_COLUMNS = ["high", "low"]
# Units that are hashed with different seeds never match.
PLAIN_SEED, STRETCH_SEED, TEXT_SEED = range(3)
# Heuristic: each character scales the probability that a document contains a unit by chance.
MATCH_PROBABILITY_PER_CHAR = 1 / 3


def remove_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 40,
    rank_by: Sequence[Column] = (),
    passage_chars: int | None = None,
    window_words: int | None = None,
    short_units: bool = False,
) -> DataFrame:
    """Remove lines or paragraphs whose normalised text occurs earlier in the corpus.

    Units are compared by a 128-bit digest of their :func:`normalised` text. A duplicate is removed
    with its trailing separator. Rows with the same doc_id and text count as one document and get
    the same result. Null and empty texts have no units.

    Args:
        min_chars: Minimum normalised unit length. Shorter units, like "Yes.", may match by chance.
        rank_by: Sort keys that define document order (ascending, nulls last). Ties are broken by
            doc_id (also nulls last), then by a deterministic order of texts, then by offset.
        passage_chars: If set, also remove duplicate passages of at least this many characters.
            Passages may span separators, but their trailing separator is kept.
        window_words: If set, also remove duplicate windows of this many words in the same way,
            regardless of sentence and unit boundaries.
        short_units: Whether to remove units below ``min_chars`` when a chance match is unlikely:
            in a duplicate text, in a duplicate sequence of units totalling ``min_chars``, or as
            boilerplate. A unit is boilerplate if its occurrences total ``min_chars`` and reach the
            chance rate given by ``MATCH_PROBABILITY_PER_CHAR`` (one in 81 documents for "Yes.").

    Returns:
        The documents with ``kept_text`` and ``removed_units``. The latter lists the removed byte
        ranges of the original text in order, each with the doc_id and offset of the kept
        occurrence. Overlapping units are merged into one range, which references the kept
        occurrence of its first unit.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"the unit must be one of {', '.join(SEPARATORS)}")
    id_prefix = concat(coalesce(col("doc_id").cast("string"), lit("")), lit("\0"))
    doc_key = unhex(sha2(concat(id_prefix, text_or_empty()), 256))
    texts = docs.select(
        doc_key.alias("document"), text_or_empty().cast("binary").alias("text")
    )
    ranked_docs = _rank_documents(docs, doc_key, rank_by)
    corpus_stats = ranked_docs.agg(count("*"), F.max("n_bytes"), F.sum("n_bytes"))
    n_documents, max_doc_bytes, total_bytes = corpus_stats.first()
    with CorpusWorkspace(docs.sparkSession, total_bytes or 0) as workspace:
        # Give each document a base offset by rank, so one global offset orders all occurrences.
        base_offset = col("number") * (max_doc_bytes or 1)
        doc_offsets = workspace.store_summary(
            ranked_docs.select("document", "doc_id", base_offset.alias("origin"))
        )
        lengths = max(1, min_chars), passage_chars, window_words
        extract_units = partial(
            _extract_units, SEPARATORS[unit], *lengths, short_units, n_documents
        )
        docs_with_units = _with_text(workspace, doc_offsets, texts).withColumn(
            "units", per_text(extract_units, UNITS_SCHEMA, col("text"))
        )
        units = workspace.store_in_chunks(
            docs_with_units.select("origin", "doc_id", inline("units"))
        )
        if window_words:
            extract_windows = partial(
                _extract_windows, SEPARATORS[unit], bool(passage_chars), window_words
            )
            duplicate_windows = _find_duplicate_windows(
                workspace,
                _find_spans_sharing_anchor(workspace, units, doc_offsets, texts),
                extract_windows,
            )
            duplicate_digests = workspace.store_summary(
                _resolve_first_occurrences(
                    _find_duplicate_digests(units), duplicate_windows
                )
            )
            duplicates = _find_duplicate_units(units, duplicate_digests).unionByName(
                duplicate_windows
            )
        else:
            duplicates = _find_duplicate_units(
                units, workspace.store_summary(_find_duplicate_digests(units))
            )
        removed_range = expr(
            "struct(start, start + size AS end, kept_doc_id, kept_start)"
        )
        ranges_by_doc = duplicates.groupBy("origin").agg(
            sort_array(collect_list(removed_range)).alias("units")
        )
        ranges_by_doc = ranges_by_doc.withColumn("ends", sort_array("units.end"))
        merged_ranges = _merge_overlaps(col("units"), col("ends"))
        removals = ranges_by_doc.select("origin", merged_ranges.alias("removed")).join(
            doc_offsets, "origin"
        )
        removals = removals.select("document", "removed")
        removals = store_result(removals.repartition(workspace.summary_files))
    removed_ranges = coalesce(
        "removed", array().cast(removals.schema["removed"].dataType)
    )
    return unwrap_rows(
        wrap_rows(docs, document=doc_key)
        .join(removals, "document", "left")
        .coalesce(workspace.text_tasks),
        removed_units=removed_ranges,
        kept_text=spans.remove_spans_from_text(
            text_or_empty("row.text"), removed_ranges
        ),
    )


def normalised(unit: str) -> str:
    """Apply NFKC normalisation and case folding, then trim and collapse whitespace."""
    return " ".join(_nfkc_casefold(unit).split())


def _nfkc_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _rank_documents(
    docs: DataFrame, document: Column, rank_by: Sequence[Column]
) -> DataFrame:
    """Return one row per document, with its size in bytes and its row ``number`` in rank order."""
    sort_keys = [
        key for column in [*rank_by, col("doc_id")] for key in (column.isNull(), column)
    ]
    doc_metadata = docs.select(
        struct(*[key.alias(f"_{i}") for i, key in enumerate(sort_keys)]).alias("rank"),
        document.alias("document"),
        "doc_id",
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    distinct_docs = doc_metadata.groupBy("document", "doc_id", "n_bytes").agg(
        F.min("rank").alias("rank")
    )
    return with_global_row_number(distinct_docs, ["rank", "document"], "number").drop(
        "rank"
    )


def _with_text(
    workspace: CorpusWorkspace, df: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each document's text. After the coalesce, tasks read shuffle partitions sequentially."""
    joined_df = df.join(texts, "document").dropDuplicates(["document"])
    return joined_df.coalesce(workspace.text_tasks)


def _place() -> Column:
    return col("origin") + col("start")


def _find_duplicate_digests(units: DataFrame) -> DataFrame:
    """Return the digests that occur more than once, with the location of each first occurrence."""
    digest_stats = units.groupBy("high", col("low").alias("kept_low")).agg(
        F.min(_place()).alias("first"),
        min_by("doc_id", _place()).alias("kept_doc_id"),
        min_by("start", _place()).alias("kept_start"),
        count("*").alias("occurrences"),
    )
    return digest_stats.filter("occurrences > 1")


def _find_duplicate_units(units: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Return the units that duplicate an earlier one, with the location of the kept occurrence."""
    joined_df = lookup_join(
        units,
        duplicate_digests,
        "high",
        hot=find_hot_keys_from_counts(duplicate_digests, "high", "occurrences"),
    )
    matches = joined_df.filter("low = kept_low AND occurrences >= needed")
    duplicates = matches.filter(_place() > col("first"))
    return duplicates.select("origin", "start", "size", "kept_doc_id", "kept_start")


def _find_duplicate_windows(
    workspace: CorpusWorkspace, stretches: DataFrame, extract_windows: Callable
) -> DataFrame:
    """Split the stretches into windows and return those that duplicate an earlier window."""
    stretches_with_windows = stretches.withColumn(
        "units", per_text(extract_windows, UNITS_SCHEMA, col("text"))
    )
    windows = stretches_with_windows.select(
        "origin", "doc_id", "offset", inline("units")
    )
    windows = windows.withColumn("start", expr("offset + start")).drop("offset")
    windows = workspace.store_in_chunks(windows)
    duplicate_digests = workspace.store_summary(_find_duplicate_digests(windows))
    duplicates = workspace.store_summary(
        _find_duplicate_units(windows, duplicate_digests)
    )
    workspace.discard(windows, duplicate_digests)
    return duplicates


def _resolve_first_occurrences(
    duplicate_digests: DataFrame, duplicate_windows: DataFrame
) -> DataFrame:
    """Redirect first occurrences that start with a removed window to that window's kept copy."""
    kept_location = struct("kept_doc_id", "kept_start")
    redirects = duplicate_windows.select(
        _place().alias("first"), kept_location.alias("source")
    )
    resolved_df = duplicate_digests.join(redirects, "first", "left").withColumn(
        "kept", coalesce("source", kept_location)
    )
    return resolved_df.select("high", "kept_low", "first", "occurrences", "kept.*")


def _find_spans_sharing_anchor(
    workspace: CorpusWorkspace,
    units: DataFrame,
    doc_offsets: DataFrame,
    texts: DataFrame,
) -> DataFrame:
    """Return the text and offset of each stretch that shares its anchor with a different stretch.

    Only the first occurrence is needed, since later ones are removed entirely.
    """
    stretches = units.filter("anchor IS NOT NULL")
    anchor_stats = stretches.groupBy("anchor").agg(
        expr("min(high) < max(high) OR min(low) < max(low)").alias("shared"),
        count("*").alias("occurrences"),
    )
    shared_anchors = workspace.store_summary(anchor_stats.filter("shared"))
    candidates = lookup_join(
        stretches,
        shared_anchors,
        "anchor",
        hot=find_hot_keys_from_counts(shared_anchors, "anchor", "occurrences"),
    )
    first_occurrences = candidates.groupBy(*DIGEST_COLUMNS).agg(
        F.min(struct("origin", "start", "size")).alias("first")
    )
    spans_by_doc = first_occurrences.groupBy("first.origin").agg(
        collect_list("first").alias("firsts")
    )
    excerpts = transform(
        "firsts",
        lambda span: struct(
            span.start.alias("offset"),
            col("text").substr(span.start + 1, span.size).alias("text"),
        ),
    )
    candidate_docs = workspace.store_summary(spans_by_doc.join(doc_offsets, "origin"))
    return _with_text(workspace, candidate_docs, texts).select(
        "origin", "doc_id", inline(excerpts)
    )


def _merge_overlaps(units: Column, ends: Column) -> Column:
    """Merge overlapping unit ranges. ``units`` and ``ends`` must be sorted independently."""
    first_units = F.filter(
        units, lambda unit, i: (i == 0) | (unit.start >= get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(units, i + 1).start, end) >= end
    )
    return zip_with(
        first_units, merged_ends, lambda unit, end: unit.withField("end", end)
    )


def _extract_units(
    separator: re.Pattern,
    min_chars: int,
    passage_chars: int | None,
    window_words: int | None,
    short_units: bool,
    n_documents: int,
    texts: TextBuffer,
) -> pa.Array:
    """Hash each text's units and, if enabled, unit sequences, passages, stretches and full text."""
    chunk = _TokenizedChunk(texts, separator, bool(passage_chars))
    units = chunk.units
    is_short = chunk.n_chars(units) < min_chars
    runs = [units[:, ~is_short]]
    if short_units:
        runs += [
            chunk.fewest_from(units, min_chars),
            chunk.fewest_up_to(units, min_chars),
        ]
    if passage_chars:
        runs.append(chunk.fewest_from(chunk.sentences, max(min_chars, passage_chars)))
    runs = np.hstack(runs)
    # Deduplicate by word range. Other runs take priority over passages, which omit the separator.
    _, unique_indices = np.unique(
        runs[0] * len(chunk.chars) + runs[1], return_index=True
    )
    hashed_runs = [chunk.hashed(runs[:, unique_indices])]
    if window_words:
        stretches, anchors = chunk.stretches(window_words)
        hashed_runs.append(chunk.hashed(stretches, STRETCH_SEED, anchors))
    if short_units:
        min_occurrences = _boilerplate_thresholds(
            chunk.n_chars(units[:, is_short]), min_chars, n_documents
        )
        hashed_runs.append(chunk.hashed(units[:, is_short], needed=min_occurrences))
        hashed_runs.append(chunk.hashed(chunk.wholes, TEXT_SEED))
    return _group_by_text(texts, hashed_runs)


def _boilerplate_thresholds(
    n_chars: np.ndarray, min_chars: int, n_documents: int
) -> np.ndarray:
    """Return the minimum occurrence count at which a short unit of each length is boilerplate."""
    expected_matches = n_documents * MATCH_PROBABILITY_PER_CHAR**n_chars
    return np.ceil(np.maximum(min_chars / n_chars, expected_matches)).astype(np.int64)


def _extract_windows(
    separator: re.Pattern, by_sentence: bool, length: int, texts: TextBuffer
) -> pa.Array:
    """Hash every sliding window of ``length`` words in each text."""
    chunk = _TokenizedChunk(texts, separator, by_sentence)
    window_starts = chunk.window_firsts(length)
    return _group_by_text(
        texts, [chunk.hashed(chunk.between(window_starts, window_starts + length))]
    )


def _group_by_text(
    texts: TextBuffer, hashed_runs: list[tuple[np.ndarray, pa.Array]]
) -> pa.Array:
    text_indices, units = zip(*hashed_runs)
    text_indices = np.concatenate(text_indices)
    sorted_units = pa.concat_arrays(units).take(np.argsort(text_indices, kind="stable"))
    return to_list_array(
        sorted_units, sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    )


class _TokenizedChunk:
    """A chunk of texts split into words, with each word normalised only once.

    Runs of consecutive words are stored as four-row arrays: the start and exclusive end word
    indices, then the start and end of the byte range to delete if the run is removed.
    """

    def __init__(self, texts: TextBuffer, separator: re.Pattern, by_sentence: bool):
        bounds = list(_unit_bounds(separator, texts))
        starts, stops, ends = np.array(bounds, np.int64).reshape(-1, 3).T
        matches = (
            SENTENCE_END.finditer(texts.data, start, stop) for start, stop, _ in bounds
        )
        sentence_ends = (
            map(re.Match.end, chain.from_iterable(matches)) if by_sentence else ()
        )
        boundaries, _ = value_counts(
            np.concatenate([starts, stops, np.fromiter(sentence_ends, np.int64)])
        )
        self.texts, self.stops = texts, stops
        self.starts, self.words = _split_and_normalize_words(texts, boundaries)
        self.content = self.words.data.replace(b"\n", b" ")
        byte_offsets = np.append(self.words.starts, len(self.content))
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) >> 6 == 2
        )
        self.chars = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        self.units = self._within(starts, stops, ends)
        self.sentences = self._within(boundaries[:-1], boundaries[1:], boundaries[1:])
        self.wholes = self._within(
            texts.offsets[:-1], texts.offsets[1:], texts.offsets[1:]
        )

    def _within(
        self, starts: np.ndarray, stops: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        start_indices, end_indices = np.searchsorted(self.starts, [starts, stops])
        return np.stack([start_indices, end_indices, starts, ends])[
            :, end_indices > start_indices
        ]

    def between(self, start_indices: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
        """Build runs from word index ranges, including trailing spaces but not the separator."""
        next_word_starts = np.append(self.starts, len(self.texts.data))[end_indices]
        unit_stops = self.stops[
            np.searchsorted(self.stops, self.starts[end_indices - 1], "right")
        ]
        return np.stack(
            [
                start_indices,
                end_indices,
                self.starts[start_indices],
                np.minimum(next_word_starts, unit_stops),
            ]
        )

    def n_chars(self, runs: np.ndarray) -> np.ndarray:
        return self.chars[runs[1]] - self.chars[runs[0]] - 1

    def fewest_from(self, segments: np.ndarray, min_chars: int) -> np.ndarray:
        """Extend each segment forwards in its text to the shortest run reaching ``min_chars``."""
        char_starts, char_ends = self.chars[segments[:2]]
        last_indices = np.searchsorted(char_ends, char_starts + min_chars, "right")
        first_indices = np.flatnonzero(last_indices < len(char_ends))
        return self._joined(
            segments[:, first_indices], segments[:, last_indices[first_indices]]
        )

    def fewest_up_to(self, segments: np.ndarray, min_chars: int) -> np.ndarray:
        """Like :meth:`fewest_from`, but extend each segment backwards."""
        char_starts, char_ends = self.chars[segments[:2]]
        first_indices = np.searchsorted(char_starts, char_ends - min_chars) - 1
        last_indices = np.flatnonzero(first_indices >= 0)
        return self._joined(
            segments[:, first_indices[last_indices]], segments[:, last_indices]
        )

    def _joined(
        self, first_segments: np.ndarray, last_segments: np.ndarray
    ) -> np.ndarray:
        same_text = self.texts.owners(first_segments[2]) == self.texts.owners(
            last_segments[2]
        )
        return np.stack(
            [first_segments[0], last_segments[1], first_segments[2], last_segments[3]]
        )[:, same_text]

    def window_firsts(self, length: int) -> np.ndarray:
        return concat_ranges(
            self.words.offsets[:-1], (self.words.counts - length + 1).clip(min=0)
        )

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the stretches that cover all windows of ``length`` words, and their anchors."""
        window_starts = self.window_firsts(length)
        ngram_size = length // 2 + 1
        ngram_hashes = mix(
            self.words.hash_runs(
                np.arange(len(self.starts) - ngram_size + 1), ngram_size
            )
        )
        rolling_min, width = ngram_hashes, 1
        while step := min(width, length - ngram_size + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        anchors = rolling_min[window_starts]
        is_stretch_start = run_start_mask(
            anchors, window_starts - np.arange(len(window_starts))
        )
        # Break ties by the leftmost n-gram so that no stretch contains the same window twice.
        is_stretch_start[1:] |= (ngram_hashes[window_starts] == anchors)[:-1]
        end_indices = window_starts[np.roll(is_stretch_start, -1)] + length
        return self.between(window_starts[is_stretch_start], end_indices), anchors[
            is_stretch_start
        ].view(np.int64)

    def hashed(
        self,
        runs: np.ndarray,
        seed: int = PLAIN_SEED,
        anchors: np.ndarray | None = None,
        needed: np.ndarray | int = 2,
    ) -> tuple[np.ndarray, pa.Array]:
        """Hash the runs and return their text indices and ``UNITS_SCHEMA`` entries."""
        start_indices, end_indices, starts, ends = runs
        bounds = zip(
            self.words.starts[start_indices].tolist(),
            self.words.ends[end_indices - 1].tolist(),
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(self.content[start:end], seed)
                for start, end in bounds
            ]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        text_indices = self.texts.owners(starts)
        return text_indices, to_struct_array(
            high=high,
            low=low,
            start=starts - self.texts.offsets[text_indices],
            size=ends - starts,
            anchor=pa.nulls(len(starts), pa.int64()) if anchors is None else anchors,
            needed=np.full(len(starts), needed, np.int64),
        )


def _unit_bounds(
    separator: re.Pattern, texts: TextBuffer
) -> Iterator[tuple[int, int, int]]:
    """Yield the (start, content end, separator end) byte offsets of each non-empty unit."""
    for start, text_end in pairwise(texts.offsets.tolist()):
        separator_spans = map(
            re.Match.span, separator.finditer(texts.data, start, text_end)
        )
        for stop, end in chain(separator_spans, [(text_end, text_end)]):
            if stop > start:
                yield start, stop, end
            start = end


def _split_and_normalize_words(
    texts: TextBuffer, boundaries: np.ndarray
) -> tuple[np.ndarray, Words]:
    """Split on whitespace and ``boundaries``; return original offsets and normalised words."""
    ascii_spaced = UNICODE_WHITESPACE.sub(
        lambda match: b" " * len(match[0]), texts.data
    )
    word_mask = TextBuffer(ascii_spaced, texts.offsets).mask(NON_WHITESPACE)
    prev_in_word = np.append(False, word_mask)
    curr_in_word = np.append(word_mask, False)
    continues_word = prev_in_word & curr_in_word
    continues_word[boundaries] = False
    starts = np.flatnonzero(curr_in_word & ~continues_word)
    packed_offsets = sizes_to_offsets(
        np.flatnonzero(prev_in_word & ~continues_word) - starts + 1
    )
    packed_words = np.full(packed_offsets[-1], ord("\n"), np.uint8)
    packed_mask = np.ones(len(packed_words), np.bool_)
    packed_mask[packed_offsets[1:] - 1] = False
    packed_words[packed_mask] = np.frombuffer(ascii_spaced, np.uint8)[word_mask]
    words_by_text = TextBuffer(
        packed_words.tobytes(), packed_offsets[np.searchsorted(starts, texts.offsets)]
    )
    normalized_texts = [
        _normalize_lines(text.decode(errors="replace")).encode()
        for text in words_by_text
    ]
    offsets = sizes_to_offsets(np.fromiter(map(len, normalized_texts), np.int64))
    return starts, Words.of(
        TextBuffer(b"".join(normalized_texts), offsets), NON_NEWLINE
    )


def _normalize_lines(words: str) -> str:
    """Normalise newline-delimited words. NFKC expands a few characters into text with spaces."""
    folded = _nfkc_casefold(words)
    return "\n".join(map(normalised, words.split("\n"))) if " " in folded else folded
