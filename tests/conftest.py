"""Fixtures and hooks for running Spark tests concurrently.

Small Spark jobs are dominated by single-threaded query planning, so each test gets its own session and directories,
and tests that need nothing else are submitted to a thread pool up front. Use `--workers 1` to run serially.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future
from typing import Any

import pytest
from pyspark.sql import SparkSession

from furrow import Settings, build_session
from furrow.operators.chunks import CHUNK_ROWS_OPTION
from furrow.operators.joins import BROADCAST_BYTES_OPTION
from furrow.sinks.record_log import RecordLog
from furrow.sources.tables import SCHEMAS
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.plain_avro import (
    build_additional_registry_records,
    build_registry_records,
)
from tests.support.tables import DataFolder

# The tests run thousands of tiny Spark jobs, for which the JVM's optimising compiler only adds overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -Xmn1g -XX:+UseTransparentHugePages"
)

# Simulate large inputs: treat keys with a few dozen rows as skewed and disable broadcast joins.
_LARGE_DATA_CONF = {
    CHUNK_ROWS_OPTION: 20,
    BROADCAST_BYTES_OPTION: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_PER_TEST_FIXTURES = {"spark", "data", "inputs", "settings", "scratch"}
_SHARED_FIXTURES = {"sample", "awkward", "empty", "crashing_folders"}
_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--workers",
        type=int,
        default=min(os.cpu_count(), 8),
        help="Spark tests to run at a time",
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the result of a test already submitted to the thread pool instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def shared_spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local Spark session in a time zone with a fractional-hour UTC offset."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "furrow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir} {_FAST_STARTUP_JVM_OPTIONS}",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> DataFolder:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables' sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return DataFolder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(shared_spark, tmp_path_factory) -> DataFolder:
    folder = DataFolder(tmp_path_factory.mktemp("awkward"))
    for name, rows in generate_edge_case_tables(seed=1).items():
        folder.add(name, rows)
    return folder


@pytest.fixture(scope="session")
def empty(shared_spark, tmp_path_factory) -> DataFolder:
    """Return a dataset in which only the schema registry tables are populated."""
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    registry = {
        "schema_versions": build_registry_records(),
        "schema_additions": build_additional_registry_records(),
    }
    for name in SCHEMAS:
        folder.add(name, registry.get(name, []))
    return folder


@pytest.fixture(scope="session")
def crashing_folders() -> Iterator[list[str]]:
    """Yield a mutable list of output directories in which jobs crash immediately after each new commit."""
    folders, original_commit = [], RecordLog.commit

    def commit_then_crash(log: RecordLog, *args: Any) -> bool:
        is_new_commit = original_commit(log, *args)
        if is_new_commit and log.folder.path.startswith(tuple(folders)):
            raise RuntimeError("simulated crash")
        return is_new_commit

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RecordLog, "commit", commit_then_crash)
        yield folders


def _get_test_params(item: pytest.Item) -> dict[str, Any]:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _build_test_fixtures(
    item: pytest.Item, request: pytest.FixtureRequest
) -> dict[str, Any]:
    session = request.getfixturevalue("shared_spark").newSession()
    for name, value in (
        _LARGE_DATA_CONF.items() if item.get_closest_marker("as_if_large") else ()
    ):
        session.conf.set(name, value)
    test_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    data_fixture_name = _get_test_params(item).get("data")
    return {
        "spark": session,
        "data": data_fixture_name and request.getfixturevalue(data_fixture_name),
        "inputs": DataFolder(test_dir / "inputs"),
        "settings": Settings(output_dir=str(test_dir / "outputs")),
        "scratch": test_dir,
    }
