"""Helpers for flat DDL schema strings, such as ``"campaign string, sk int"``."""

from __future__ import annotations

from collections.abc import Mapping


def column_types(schema: str) -> dict[str, str]:
    """Map each column name to its data type, in schema order."""
    return dict(column.split() for column in schema.split(","))


def to_schema(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
