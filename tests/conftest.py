"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offerlink import Sources, Workspace
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CallLog, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession with an unusual time zone, since no result may depend on it.

    Python workers omit the working directory from `sys.path` to mimic executors that do not have
    the package installed.
    """
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case input tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write every input table with no rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the generated, edge-case and empty input datasets."""
    if request.param == "generated":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Return an empty workspace."""
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def call_log(tmp_path) -> CallLog:
    """Return a log that records the handler calls made during the test."""
    return CallLog(tmp_path / "calls")


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that builds `Sources` from rows per table; omitted tables are empty."""
    return lambda **rows: Sources(
        spark, write_tables(tmp_path_factory.mktemp("sources"), **rows)
    )


@pytest.fixture
def configure(spark):
    """Yield a setter that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
