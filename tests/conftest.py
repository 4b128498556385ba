"""Shared pytest fixtures for the Spark session, lakes and test datasets."""

from __future__ import annotations

import pytest

from tallylake import Lake, build_session
from tests.awkward import generate_edge_case_tables, generate_null_tables
from tests.support import (
    DATA_KINDS,
    LARGE_DATA_SETTINGS,
    get_data_dir,
    settings,
    write_inputs,
)

# Thousands of tiny queries do not benefit from the optimizing JIT compiler or large buffers, and
# each checksum or marker file spawns a process on the local file system.
TINY_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            **TINY_QUERY_SETTINGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake at a path that requires URL encoding."""
    return Lake.open(spark, str(tmp_path / "the lake"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create a data directory with nulls, duplicates, hot keys and unparseable strings."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def hollow_dir(spark, tmp_path_factory):
    """Create a data directory in which every nullable column is null."""
    return write_inputs(tmp_path_factory.mktemp("hollow"), **generate_null_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATA_KINDS)
def data_dir(request):
    """Parametrize a test over each kind of data directory that a job must handle."""
    if request.param == "typical":
        return get_data_dir("sf0.01")
    if request.param.endswith("large"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: no broadcasts, skew handling, many ranges."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    """Run a test twice: with the default settings and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
