"""Register lake tables in the session catalog and validate them by name.

All tables are external, so registering or dropping one never modifies its files. A table name
resolves to the lake that registered it most recently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlake.session import run_concurrently
from leadlake.sources.tables import Table, WriteResult


class TableCheckError(RuntimeError):
    """Raised when a table is missing or has an unexpected type, schema or row count."""


def declare(
    table: Table, using: str = "parquet", options: Mapping[str, str] | None = None
) -> None:
    """Drop and recreate the table's catalog entry, then discover its partitions."""
    drop(table.spark, table.spec.name)
    _create_table(table, using, options)
    discover_partitions(table)


def register_if_absent(
    table: Table, using: str = "parquet", options: Mapping[str, str] | None = None
) -> None:
    """Register the table unless it is already in the catalog with the same location."""
    location = _describe_table(table.spark, table.spec.name).get("Location")
    if location not in (None, table.files.qualified(table.path)):
        drop(table.spark, table.spec.name)
    _create_table(table, using, options)


def drop(spark: SparkSession, name: str) -> None:
    """Drop an external table. Raise for a managed table, as dropping it would delete its files."""
    table_type = _describe_table(spark, name).get("Type")
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type is not None:
        raise TableCheckError(f"{name} exists and is not an external table")


def publish(table: Table, df: DataFrame, keep_definition: bool = False) -> WriteResult:
    """Overwrite a table and register it in the catalog.

    ``keep_definition`` preserves an existing catalog entry, including its grants.
    """
    write_result = table.overwrite(df)
    if keep_definition:
        register_if_absent(table)
        discover_partitions(table)
    else:
        declare(table)
    return write_result


def discover_partitions(table: Table) -> None:
    """Sync the catalog with files and partitions written directly to storage."""
    if table.spec.partition_by:
        table.spark.sql(f"MSCK REPAIR TABLE {table.spec.name} SYNC PARTITIONS")
    else:
        table.spark.catalog.refreshTable(table.spec.name)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {database}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)


def describe(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """Return a table's column names and types in schema order."""
    return spark.table(name).dtypes


def count_partitions(spark: SparkSession, name: str) -> int:
    """Count the partitions registered in the catalog, which may differ from those in storage."""
    return len(spark.sql(f"SHOW PARTITIONS {name}").collect())


def open_table(table: Table) -> DataFrame:
    """Read a table from the catalog after checking that it exists with the expected schema."""
    spark, spec = table.spark, table.spec
    if spec.short_name not in list_tables(spark, spec.database):
        raise TableCheckError(f"{spec.name} is not in the catalog")
    columns = describe(spark, spec.name)
    # The catalog lists partition columns last.
    if columns != sorted(
        spec.types.items(), key=lambda column: column[0] in spec.partition_by
    ):
        raise TableCheckError(
            f"{spec.name} has the columns {columns}, not {spec.schema}"
        )
    return spark.table(spec.name)


def check_table(table: Table, expected_rows: int | None = None) -> int:
    """Validate a catalog table against its spec and ``expected_rows``, and return its row count."""
    row_count = open_table(table).count()
    if expected_rows not in (None, row_count):
        raise TableCheckError(
            f"{table.spec.name} shows {row_count} rows, not {expected_rows}"
        )
    return row_count


def check_tables(spark: SparkSession, tables: Sequence[Table]) -> dict[str, int]:
    """Validate tables concurrently and return their row counts keyed by qualified name."""
    row_counts = run_concurrently(spark, check_table, tables)
    return {table.spec.name: row_count for table, row_count in zip(tables, row_counts)}


def _create_table(table: Table, using: str, options: Mapping[str, str] | None) -> None:
    spec = table.spec
    location = table.files.qualified(table.path)
    if not table.exists():
        table.files.make_folder(location)
    db_path = location.rpartition("/")[0]
    table.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {spec.database} LOCATION {_quote_literal(db_path)}"
    )
    clauses = [f"CREATE TABLE IF NOT EXISTS {spec.name} ({spec.schema}) USING {using}"]
    if options:
        settings = ", ".join(
            f"{name} {_quote_literal(value)}" for name, value in options.items()
        )
        clauses.append(f"OPTIONS ({settings})")
    if spec.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(spec.partition_by)})")
    table.spark.sql(" ".join([*clauses, f"LOCATION {_quote_literal(location)}"]))


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
