"""Check each job's output against its reference SQL query, where one exists."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from leadlake.jobs import layers, tables
from leadlake.jobs.registry import SQL_FOLDER, discover_jobs, get_reference_sql
from tests import thresholds
from tests.comparison import assert_same_table, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Submit the jobs selected for this test class and yield their futures by job name.

    Small jobs spend most of their time waiting, so they run concurrently. Jobs that share catalog
    names run serially.
    """

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, folder).toArrow()

    def select_pool(name: str) -> ThreadPoolExecutor:
        return (
            serial_pool
            if inspect.getmodule(JOBS[name]) in (layers, tables)
            else parallel_pool
        )

    serial_pool = ThreadPoolExecutor(1)
    parallel_pool = ThreadPoolExecutor(3)
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    yield {name: select_pool(name).submit(run_job, name) for name in job_names}
    for pool in (serial_pool, parallel_pool):
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(results: dict, name: str, folder: str) -> int:
    expected = run_sql(get_reference_sql(name), folder)
    assert_same_table(results[name].result(), expected)
    return expected.num_rows


class TestOddRowsAndHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, odd_archive):
        with thresholds.lower_skew_thresholds(), thresholds.nothing_is_small(spark):
            yield odd_archive

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, results, folder, name):
        assert assert_matches_sql(results, name, folder) > 0


class TestSampleDeliveries:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, small_archive):
        return small_archive

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, results, folder, name):
        assert_matches_sql(results, name, folder)


class TestEmptyFeeds:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, empty_archive):
        return empty_archive

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, results, folder, name):
        if name in JOBS_WITH_SQL:
            assert_matches_sql(results, name, folder)
        else:
            assert results[name].result().num_rows == 0


def test_every_job_has_a_docstring():
    assert all(inspect.getdoc(job) for job in JOBS.values())


def test_every_sql_file_belongs_to_a_job():
    query_names = {path.name.removesuffix(".sql") for path in SQL_FOLDER.iterdir()}
    assert query_names - set(JOBS) == {"shared_views"}
