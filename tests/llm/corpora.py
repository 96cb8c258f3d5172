"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ño ßa".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\v\f ",
    "one",
    "One",
    "two words",
    "no break space\x85here \x00nul \x1fsep",
    "日本語のテキスト 😀 İstanbul ÉCOLE école",
    "a" * 3_000,
    "ab " * 700,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "digest",
    "text_id",
    "size",
    "name",
    "features",
    "Score",
    "kept",
    "_salt",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def assign_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def add_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rng = random.Random(99)
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000)]
    return [
        *rows,
        *enumerate(edge_cases, 1_000_000),
        rows[0],
        (rows[1][0], generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra, non-orderable columns of conflicting names."""
    extra_columns = {
        name: create_map(lit("a"), lit(1))
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    ids, texts = ([row[i] for row in rows] for i in range(2))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)
