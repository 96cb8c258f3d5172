"""Dense features for toxicity classification, and the lexicon that most of them are based on.

The lexicon is learned from labelled texts, so it needs no word list and works in any language. Its
*terms* are whole words and word prefixes, lowercased and with look-alike characters normalized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, sqrt

from leadlake.llm.batches import (
    TextBuffer,
    make_byte_class,
    iter_chunks,
    to_list_array,
    pack,
    run_start_mask,
    value_counts,
)
from leadlake.llm.words import (
    UPPERCASE,
    LETTER_OR_DIGIT,
    LETTERS,
    LOW_BYTE_MASKS,
    FingerprintIndex,
    Words,
    sliding_uint64,
    mix,
)

# Training texts use an out-of-fold lexicon; otherwise a text's own rare words would leak its label.
# New texts use the lexicon learned from all folds, which has index NUM_FOLDS.
NUM_FOLDS = 5
STEM_BYTES = (4, 6)
# Term strength ranges from 0 (no more toxic than the average text) to 1 (certainly toxic).
STRENGTH_TIERS = (0.25, 0.5, 0.8)
CONTEXT_WINDOW_WORDS = 5
PASSAGE_WORDS = 200

# Leetspeak characters and the letters they represent.
LOOK_ALIKES = b"013457@$!"
MEANT_LETTERS = b"oieastasi"
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves ur "
    "du dich dir dein deine euch "
    "tu toi vous votre "
    "tú usted ustedes vosotros"
)

DEOBFUSCATION_TABLE = bytes.maketrans(LOOK_ALIKES, MEANT_LETTERS)
LETTER = make_byte_class(LETTERS)
OBFUSCATION_CHARS = make_byte_class(LOOK_ALIKES + b"*")
PUNCTUATION = [make_byte_class(marks) for marks in (b"!", b"?", b".,;:", b"#$%&*@")]


def learn_lexicon(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the strongest terms in the examples (text, label, fold), with ``strengths`` per lexicon."""
    fold_label = (2 * col("fold") + col("label")).alias("cell")
    fold_labels = range(2 * NUM_FOLDS)
    group_sizes = dict(examples.groupBy(fold_label).count().collect())
    partial_counts = examples.select("text", fold_label).mapInArrow(
        _count_terms, ", ".join(["term long", *(f"_{i} int" for i in fold_labels)])
    )
    term_counts = partial_counts.groupBy("term").agg(
        *[F.sum(f"_{i}").alias(f"_{i}") for i in fold_labels]
    )

    def compute_strength(held_out_fold: int) -> Column:
        train_groups = [i for i in fold_labels if i // 2 != held_out_fold]
        n_texts, n_toxic = (
            sum(group_sizes.get(i, 0) for i in groups)
            for groups in (train_groups, train_groups[1::2])
        )
        base_rate = (n_toxic + 1) / (n_texts + 2)
        n_texts, n_toxic = (
            sum(col(f"_{i}") for i in groups)
            for groups in (train_groups, train_groups[1::2])
        )
        return (
            (_wilson_lower_bound(n_toxic, n_texts) - base_rate) / (1 - base_rate)
        ).cast("float")

    scored_terms = term_counts.select(
        "term", array(*map(compute_strength, range(NUM_FOLDS + 1))).alias("strengths")
    )
    strong_terms = scored_terms.filter(array_max("strengths") >= STRENGTH_TIERS[0])
    return (
        strong_terms.orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval at two standard deviations (z = 2)."""
    spread = sqrt(successes * (trials - successes) / greatest(trials, lit(1)) + 1)
    return (successes + 2 - 2 * spread) / (trials + 4)


class FeatureExtractor:
    """Computes text features using the lexicon returned by :func:`learn_lexicon`."""

    def __init__(self, lexicon: pa.Table):
        terms, strengths = (
            column.combine_chunks() for column in lexicon.sort_by("term").columns
        )
        self._terms = FingerprintIndex(terms.to_numpy())
        self._strengths = strengths.flatten().to_numpy().reshape(-1, NUM_FOLDS + 1)
        pronouns, _ = _normalize_words(
            TextBuffer.of(pa.array([SECOND_PERSON_PRONOUNS]))
        )
        self._second_person = FingerprintIndex(np.sort(pronouns.hashes))

    def describe(self, texts: TextBuffer, lexicon_indices: pa.Array) -> pa.Array:
        """Return a feature vector for each text. Empty texts get all zeros."""
        words, obfuscation_mask = _normalize_words(texts)
        text_indices = words.owners()
        n_words = words.counts.clip(min=1)

        def count_per_text(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_indices[word_indices], weights, len(texts))

        def max_per_text(word_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(texts))
            np.maximum.at(maxima, text_indices[word_indices], values)
            return maxima

        features = []
        max_strengths = np.zeros(len(text_indices), np.float32)
        for terms in _terms(words):
            hits, term_indices = self._terms.find(terms)
            strengths = self._strengths[
                term_indices, lexicon_indices.to_numpy()[text_indices[hits]]
            ]
            max_strengths[hits] = np.maximum(max_strengths[hits], strengths)
            features += [
                count_per_text(hits[strengths >= tier]) / n_words
                for tier in STRENGTH_TIERS
            ]

        hits = np.flatnonzero(max_strengths >= STRENGTH_TIERS[0])
        # Pad positions between texts so that no passage or context window crosses a text boundary.
        hit_positions = hits + text_indices[hits] * PASSAGE_WORDS
        weights = max_strengths[hits].astype(np.float64) ** 3
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(1000 * weights))])
        passage_scores = (
            prefix_sums[np.searchsorted(hit_positions, hit_positions + PASSAGE_WORDS)]
            - prefix_sums[:-1]
        )
        pronouns, _ = self._second_person.find(words.hashes)
        pronoun_positions = pronouns + text_indices[pronouns] * PASSAGE_WORDS
        start, end = np.searchsorted(
            pronoun_positions,
            [
                hit_positions - CONTEXT_WINDOW_WORDS,
                hit_positions + CONTEXT_WINDOW_WORDS + 1,
            ],
        )
        obfuscated_words = (
            np.searchsorted(words.starts, np.flatnonzero(obfuscation_mask), "right") - 1
        )
        obfuscated_words = obfuscated_words[run_start_mask(obfuscated_words)]
        features += [
            count_per_text(hits, weights) / n_words,
            max_per_text(hits, max_strengths[hits]),
            max_per_text(hits, passage_scores),
            count_per_text(pronouns) / n_words,
            count_per_text(hits, weights * (end > start)) / n_words,
            texts.count(UPPERCASE) / texts.sizes.clip(min=1),
            *(texts.count(marks) / n_words for marks in PUNCTUATION),
            count_per_text(obfuscated_words) / n_words,
            count_per_text(obfuscated_words, max_strengths[obfuscated_words]) / n_words,
        ]
        return to_list_array(
            np.column_stack(features).ravel(), np.arange(len(texts) + 1) * len(features)
        )


def _normalize_words(texts: TextBuffer) -> tuple[Words, np.ndarray]:
    """Return lowercased, deobfuscated words and a mask of obfuscation bytes between two letters."""
    strings = pack(np.frombuffer(texts.data, np.uint8), texts.offsets).view(pa.string())
    lowercased = TextBuffer.of(pc.utf8_lower(strings))
    is_letter = lowercased.mask(LETTER)
    obfuscation_mask = np.zeros(len(lowercased.data) + 1, np.bool_)
    obfuscation_mask[1:-2] = (
        is_letter[:-2] & lowercased.mask(OBFUSCATION_CHARS)[1:-1] & is_letter[2:]
    )
    obfuscation_mask[lowercased.offsets] = obfuscation_mask[lowercased.offsets - 1] = (
        False
    )
    normalized = TextBuffer(
        lowercased.data.translate(DEOBFUSCATION_TABLE), lowercased.offsets
    )
    return (
        Words(normalized, lowercased.mask(LETTER_OR_DIGIT) | obfuscation_mask[:-1]),
        obfuscation_mask[:-1],
    )


def _terms(words: Words) -> list[np.ndarray]:
    """Return one fingerprint array per term type: whole words, then each stem length."""
    prefixes = sliding_uint64(words.data)[words.starts]
    sizes = words.ends - words.starts
    stems = [
        prefixes & LOW_BYTE_MASKS[sizes.clip(max=size)] | size << 56
        for size in STEM_BYTES
    ]
    return [hashes.view(np.int64) for hashes in (words.hashes, *map(mix, stems))]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term in a chunk, by fold and label."""
    for rows, texts in iter_chunks(batches):
        words, _ = _normalize_words(texts)
        text_indices = words.owners()
        fold_labels = rows["cell"].to_numpy()
        for terms in _terms(words):
            encoded = pa.array(terms).dictionary_encode()
            pairs, _ = value_counts(
                encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_indices
            )
            codes, pair_text_indices = np.divmod(pairs, len(texts))
            counts = np.zeros((2 * NUM_FOLDS, len(encoded.dictionary)), np.int32)
            np.add.at(counts, (fold_labels[pair_text_indices], codes), 1)
            count_columns = {f"_{i}": column for i, column in enumerate(counts)}
            yield pa.record_batch({"term": encoded.dictionary, **count_columns})
