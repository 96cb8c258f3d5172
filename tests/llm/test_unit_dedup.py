"""Test line and paragraph deduplication against a single-pass, dictionary-based reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from leadlake.llm import queries, unit_dedup, workspace
from leadlake.llm.batches import CHUNK_BYTES, per_text
from leadlake.llm.unit_dedup import normalised, remove_duplicate_units
from tests import thresholds
from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)


def run_line_dedup(spark, archive_dir, texts: list[str]) -> list[str]:
    docs_df = create_documents_df(spark, assign_ids(texts)).select("doc_id", "text")
    docs_df.write.parquet(f"{archive_dir}/documents.parquet")
    return [
        row.kept_text
        for row in sorted(queries.repeated_lines(spark, str(archive_dir)).collect())
    ]


def test_keeps_first_occurrence_of_duplicate_line(spark, nothing_is_small):
    rng = random.Random(1)
    lines = (
        [generate_text(rng, rng.randint(1, 15)) for _ in range(60)]
        + [generate_text(rng, 20)] * 40
        + [""]
    )
    lines += [f" {line.upper()}\r" for line in lines[:20]]
    texts = [
        "short",
        "also short",
        *("\n".join(rng.choices(lines, k=9)) for _ in range(100)),
    ]
    rows = add_edge_case_rows(assign_ids(texts))
    first_occurrences, expected = {}, {}
    for doc_id, text in dict.fromkeys(rows):
        start, kept_text, removed_units = 0, "", []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
            end = start + len(line.encode())
            first_occurrence = first_occurrences.setdefault(
                normalised(line), (doc_id, start)
            )
            if first_occurrence != (doc_id, start) and len(normalised(line)) >= 40:
                removed_units.append((start, end, *first_occurrence))
            else:
                kept_text += line
            start = end
        expected[doc_id, text] = kept_text, removed_units
    actual = remove_duplicate_units(create_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.kept_text, list(map(tuple, row.removed_units))) == expected[
            row.doc_id, row.text
        ]


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    rows = [
        (1, "Intro\n\nﬁrst line\nsecond line", None),
        (2, "First  line second line\n \nÉnd", 7),
        (3, "first line\nsecond line\n\nfirst line", 5),
        (4, "first line\nsecond line", 5),
        (None, "énd", 7),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    deduped_df = remove_duplicate_units(
        docs_df, "paragraph", min_chars=1, rank_by=[col("rank")]
    )
    assert_rows(
        deduped_df.select("doc_id", "kept_text"),
        [(1, "Intro\n\n"), (2, "Énd"), (3, rows[2][1]), (4, ""), (None, "")],
    )


def test_keeps_first_occurrence_of_passage_embedded_in_distinct_lines(spark):
    rng = random.Random(2)
    sentences = [
        f"{generate_text(rng, n_words)}. " for n_words in (12, 1, 9, 2, 14, 13)
    ]
    passage = "".join(sentences)
    rows = [
        (1, f"One. {passage}Two."),
        (2, f"Title\nThree! {passage.upper()}Four."),
        (3, f"Five? {passage}\nSix."),
        (4, f"Seven. {sentences[0]}Eight. {sentences[-1]}"),
        (5, f"One. {passage}Two.\nNine."),
    ]
    size = len(passage.encode())
    upper_size = len(passage.upper().encode())
    actual = remove_duplicate_units(
        create_documents_df(spark, rows), passage_chars=120
    ).collect()
    assert {
        row.doc_id: (row.kept_text, *map(tuple, row.removed_units)) for row in actual
    } == {
        1: (rows[0][1],),
        2: ("Title\nThree! Four.", (13, 13 + upper_size, 1, 5)),
        3: ("Five? \nSix.", (6, 6 + size, 1, 5)),
        4: (rows[3][1],),
        5: ("Nine.", (0, size + 10, 1, 0)),
    }


def test_passage_dedup_matches_brute_force(spark, nothing_is_small):
    rng = random.Random(3)
    sentence_pool = [
        f"{generate_text(rng, rng.randint(1, 9))}{rng.choice('.!?')} " for _ in range(9)
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randint(1, 12))) for _ in range(80)
    ]
    rows = add_edge_case_rows(
        assign_ids(["short", "also short", *texts, sentence_pool[0] * 5_000])
    )
    seen, expected = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        sentences, removed_indices = (
            re.findall(r"[^.!?]+(?:[.!?] )?", text or ""),
            set(),
        )
        spans = {(0, len(sentences))}
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                if len(normalised("".join(sentences[start:end]))) >= 60:
                    spans.add((start, end))
                    break
        for start, end in sorted(spans):
            content = normalised("".join(sentences[start:end]))
            if content in seen and len(content) >= 60:
                removed_indices.update(range(start, end))
            seen.add(content)
        kept_sentences = (
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        expected[doc_id, text] = "".join(kept_sentences)
    deduped_df = remove_duplicate_units(
        create_documents_df(spark, rows), min_chars=60, passage_chars=60
    )
    assert_rows(
        deduped_df.select("doc_id", "kept_text"),
        [(row[0], expected[row]) for row in rows],
    )


def test_removes_duplicate_over_fifty_words_regardless_of_line_wrapping(
    spark, tmp_path
):
    words = generate_text(random.Random(4), 200).split()
    wrapped = "\n".join(" ".join(words[i : i + 3]) for i in range(20, 71, 3))
    texts = [
        " ".join(words),
        f"Before {wrapped} after",
        f"Only {' '.join(words[100:150])} fifty",
    ]
    assert run_line_dedup(spark, tmp_path, texts) == [
        texts[0],
        "Before after",
        texts[2],
    ]


def test_removes_duplicate_passage_spanning_line_break(spark):
    first, second = "a" * 70, "b" * 70
    rows = [
        (1, f"One. {first}. {second}. Two."),
        (2, f"Three. {first}.\n{second}. Four."),
    ]
    deduped_df = remove_duplicate_units(
        create_documents_df(spark, rows), passage_chars=120
    )
    assert_rows(
        deduped_df.select("doc_id", "kept_text"), [rows[0], (2, "Three. Four.")]
    )


@pytest.mark.parametrize("length", [4, 51])
def test_word_window_dedup_matches_brute_force(spark, nothing_is_small, length):
    rng = random.Random(5)
    source_words = [
        *generate_text(rng, 150).split(),
        "¨a",
        "ﬁ´",
        *generate_text(rng, 150).split(),
        *["x", "y"] * 40,
    ]
    separators = [" "] * 20 + ["\n", " \n\n ", "\t", "\u00a0", "\u3000 "]
    texts = ["short", "also short", " ".join(rng.choices("ab", k=300))]
    # Generate synthetic near-duplicates with deliberate word, case and whitespace changes.
    for start in rng.choices(range(len(source_words) - 50), k=80):
        duplicate = make_near_duplicate(
            rng, " ".join(source_words[start : start + rng.randint(49, 160)]), start % 3
        )
        words = (rng.choice([word, word.upper()]) for word in duplicate.split())
        texts.append("".join(word + rng.choice(separators) for word in words))
    rows = add_edge_case_rows(assign_ids(texts))
    first_occurrences, expected = {}, {}
    for doc_id, text in dict.fromkeys(rows):
        words, bounds, start, removed_units = [], [], 0, []
        for token in re.findall(r"\S+[^\S\n]*|\s+", text or ""):
            if not token.isspace():
                words.append(normalised(token))
                bounds.append((start, start + len(token.encode())))
            start += len(token.encode())
        for i in range(len(words) - length + 1):
            start = bounds[i][0]
            end = bounds[i + length - 1][1]
            first_occurrence = first_occurrences.setdefault(
                " ".join(words[i : i + length]), (doc_id, start)
            )
            if first_occurrence == (doc_id, start):
                continue
            if removed_units and start < removed_units[-1][1]:
                removed_units[-1][1] = end
            else:
                removed_units.append([start, end, *first_occurrence])
        expected[doc_id, text] = removed_units
    docs_df = create_documents_df(spark, rows)
    actual = remove_duplicate_units(
        docs_df, min_chars=10**9, window_words=length
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(list, row.removed_units)) == expected[row.doc_id, row.text]


def test_removes_duplicate_short_lines_but_keeps_coincidental_matches(spark, tmp_path):
    # The navigation menu, copyright notice and short replies are synthetic.
    menu = "Home\nProducts\nOur customers\nPrices\nAbout us\nJobs\nHelp\n"
    cases = [
        (f"One\n{menu}Two\nYes.\nAll rights reserved.", None),
        (f"Three\n{menu}Four\nYes.", "Three\nFour\nYes."),
        ("Five\nALL RIGHTS RESERVED.\nSix", "Five\nSix"),
        ("Hi\n\nBye\n", None),
        ("Hi\n\nBye\n", ""),
        ("Yes.", None),
    ]
    expected = [text if kept_text is None else kept_text for text, kept_text in cases]
    assert run_line_dedup(spark, tmp_path, [text for text, _ in cases]) == expected


def test_short_line_dedup_matches_brute_force(spark, nothing_is_small):
    rng = random.Random(6)
    line_pool = [generate_text(rng, rng.randint(1, 8)) for _ in range(400)]
    starts = rng.choices(range(len(line_pool)), k=150)
    texts = [
        line_pool[i : i + rng.randint(1, 6)] + rng.choices(line_pool, k=i % 2)
        for i in starts
    ]
    texts += [[f"{i}", "Yes." if i < 12 else "Top."] for i in range(1_000)]
    line_counts = Counter(normalised(line) for lines in texts for line in lines)
    seen, seen_texts, expected = set(), set(), []
    for lines in texts:
        removed_indices = (
            set(range(len(lines))) if tuple(lines) in seen_texts else set()
        )
        seen_texts.add(tuple(lines))
        for start, end in combinations(range(len(lines) + 1), 2):
            content = normalised(" ".join(lines[start:end]))
            is_frequent = line_counts[content] >= max(
                40 / len(content), len(texts) / 3 ** len(content)
            )
            if content in seen and (len(content) >= 40 or is_frequent):
                removed_indices.update(range(start, end))
            seen.add(content)
        expected.append(
            "".join(
                f"{line}\n" for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    assert ["".join(expected).count(line) for line in ("Yes.", "Top.")] == [12, 1]
    docs_df = create_documents_df(
        spark, assign_ids("\n".join([*lines, ""]) for lines in texts)
    )
    deduped_df = remove_duplicate_units(docs_df, short_units=True)
    assert_rows(deduped_df.select("doc_id", "kept_text"), assign_ids(expected))


def test_hashing_batches_do_not_exceed_chunk_size(spark, monkeypatch):
    def per_text_with_size_check(compute, result_type, text):
        def check_size_and_compute(texts, batch_slice):
            if batch_slice.get_total_buffer_size() > CHUNK_BYTES:
                raise MemoryError("the batch holds more than a chunk of text")
            return compute(texts)

        return per_text(check_size_and_compute, result_type, text, text)

    monkeypatch.setattr(unit_dedup, "per_text", per_text_with_size_check)
    line = generate_text(random.Random(7), 2_000)
    texts = [f"{i}\n{line}" for i in range(3 * CHUNK_BYTES // len(line))]
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with thresholds.setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", "1"
    ):
        deduped_df = remove_duplicate_units(
            create_documents_df(spark, assign_ids(texts)), window_words=51
        )
    expected = [texts[0], *(f"{i}\n" for i in range(1, len(texts)))]
    assert_rows(deduped_df.select("doc_id", "kept_text"), assign_ids(expected))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_file_count_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    original_write, file_counts = workspace._write, []

    def write_and_count_files(df, folder):
        written_df = original_write(df, folder)
        file_counts.append(len(written_df.inputFiles()))
        return written_df

    monkeypatch.setattr(workspace, "_write", write_and_count_files)
    parallelism = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3 * parallelism)
    line = generate_text(random.Random(8), 80)
    texts = [f"{i}\n{line}" for i in range(30 * parallelism)]
    with thresholds.disable_partition_coalescing(session), thresholds.nothing_is_small(
        session
    ):
        deduped_df = remove_duplicate_units(
            create_documents_df(session, assign_ids(texts)), window_words=51
        )
        expected = [texts[0], *(f"{i}\n" for i in range(1, len(texts)))]
        assert_rows(deduped_df.select("doc_id", "kept_text"), assign_ids(expected))
        assert deduped_df.rdd.getNumPartitions() == parallelism
    *summary_file_counts, window_file_count, unit_file_count = sorted(file_counts)
    assert set(summary_file_counts) == {1}
    assert window_file_count <= unit_file_count == parallelism


def test_handles_null_and_blank_texts(spark, tmp_path):
    assert run_line_dedup(spark, tmp_path, [None, "", " \n", " \n"]) == [
        "",
        "",
        " \n",
        " \n",
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_units(create_documents_df(spark, [])).collect() == []
