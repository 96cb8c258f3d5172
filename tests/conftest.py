"""Shared fixtures: the Spark session and the test data archives."""

from __future__ import annotations

import os

import pytest

from leadlake import Lake, build_session
from tests import made_up, thresholds

# Tests run many tiny jobs, so startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def _get_sample_archive_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the archive {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _get_sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return _get_sample_archive_path("sf0.1")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return made_up.write_archive(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return made_up.write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_keys_are_hot():
    with thresholds.lower_skew_thresholds():
        yield


@pytest.fixture
def nothing_is_small(spark):
    with thresholds.nothing_is_small(spark):
        yield
