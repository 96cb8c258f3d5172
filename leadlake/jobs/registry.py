"""Job discovery and lookup of the reference SQL that defines each job's expected output."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs import (
    audits,
    customers,
    layers,
    loads,
    marketing,
    predictions,
    streams,
    tables,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    loads,
    tables,
    layers,
    upkeep,
    audits,
    marketing,
    customers,
    predictions,
    streams,
)
SQL_FOLDER = resources.files(__package__) / "sql"


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's equivalent DuckDB query over the archive tables, or None if it has none.

    Reference queries are used to test the jobs and favour simplicity over scalability.
    """
    sql_file = SQL_FOLDER / f"{job_name}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to make a query self-contained."""
    return f"{(SQL_FOLDER / 'shared_views.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
