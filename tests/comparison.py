"""Helpers for inspecting results and comparing them with DuckDB's output on the same archive."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from leadlake.feeds import FEEDS
from leadlake.jobs.registry import with_shared_views
from leadlake.sources.tables import Table


def run_sql(statement: str, archive_folder: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over an archive's tables and any additional named Arrow tables."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in (feed.name + suffix for feed in FEEDS for suffix in ("", "_csv")):
            conn.read_parquet(f"{archive_folder}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


def fetch_rows(statement: str, archive_folder: str, **tables: pa.Table) -> list[tuple]:
    """Return the rows of a SQL statement, which may use shared views such as ``first_touches``."""
    return _to_tuples(run_sql(with_shared_views(statement), archive_folder, **tables))


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row. Timestamps are in UTC."""
    return Counter(_to_tuples(df.select(*(columns or df.columns)).toArrow()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert count_rows_by_value(df) == Counter(expected)


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """Return the Parquet files of a table or one partition. File names change on rewrite."""
    return set(Path(table.path, partition).rglob("*.parquet"))


@contextmanager
def damaged(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that nothing reads or replaces them."""
    originals = {path: path.read_bytes() for path in files}
    assert originals
    for path in originals:
        path.write_bytes(b"deliberately damaged for this test")
    yield
    for path, content in originals.items():
        assert path.exists()
        path.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return _to_tuples(sorted_table)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
