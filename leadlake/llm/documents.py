"""Helpers for hashing and deduplicating texts and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    unhex,
)

from leadlake.operators.lookup import lookup_join

# Captures the host: after an optional scheme and user info, up to a port, path, query or fragment.
HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but also replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def text_digest() -> Column:
    """Return the SHA-256 digest of a row's text, for use as a grouping and join key."""
    return unhex(sha2(text_or_empty(), 256))


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or null if there is none."""
    host = regexp_extract(lower(col(url_col).cast("string")), HOST_PATTERN, 1)
    return nullif(host, lit(""))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text: text_id, digest, text, n_bytes, copies and first_doc_id.

    Duplicates are aggregated map-side before the shuffle. ``text_id`` is only stable once the
    result is materialised.
    """
    texts = docs.groupBy(text_digest().alias("digest")).agg(
        first(text_or_empty()).alias("text"),
        count("*").alias("copies"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return texts.withColumns(
        {"n_bytes": octet_length("text"), "text_id": monotonically_increasing_id()}
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with intermediate columns."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``results``, replacing columns with the same names."""
    fields = wrapped.schema["row"].dataType.names
    passthrough_cols = [
        col("row")[name].alias(name) for name in fields if name.lower() not in results
    ]
    return wrapped.select(
        *passthrough_cols, *[column.alias(name) for name, column in results.items()]
    )


def join_by_text(
    docs: DataFrame, lookup: DataFrame, hot_digests: Sequence
) -> DataFrame:
    """Wrap the documents and left join ``lookup`` on the text digest, salting hot keys."""
    wrapped = wrap_rows(docs, digest=text_digest())
    return lookup_join(
        wrapped, lookup, "digest", "left", hot_digests, salt_by=["row.doc_id"]
    )
