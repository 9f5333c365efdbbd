"""Shared fixtures: the Spark session and the datasets used to test the jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillstream.sources.jdbc import JdbcDatabase
from tillstream.sources.topics import FolderTopics

pytest.register_assert_rewrite("tests.support")

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help=f"a folder in TEST_DATA_DIR, or '{EDGE_CASE_DATASET}', to check the jobs on (default: {EDGE_CASE_DATASET} and sf0.01)",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("dataset") or [EDGE_CASE_DATASET, "sf0.01"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Cache generated code, since each job runs on several datasets. Skip checksum files, which only slow tests down.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass",
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
        )
        # Disable the optimizing JIT compiler, which doesn't help short runs, and write Derby logs to the temp directory.
        .config(
            "spark.driver.extraJavaOptions",
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Dderby.system.home={temp_dir}",
        )
        # Results must not depend on the session time zone, so use one far from UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    from tests import awkward

    dataset_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    for table_name, rows in awkward.build_dataset().items():
        awkward.write(dataset_dir, table_name, rows)
    return dataset_dir


@pytest.fixture
def topics(spark, tmp_path) -> FolderTopics:
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def database(spark) -> JdbcDatabase:
    """Create an in-memory Derby database. Derby ships with Spark, runs embedded and opens no port."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcDatabase(spark, url, connections=2, text_type="VARCHAR(500)")


@pytest.fixture
def tiny_groups(spark) -> Iterator[None]:
    """Lower the skew threshold to 24 rows per group so that small inputs exercise the hot-key code paths."""
    spark.conf.set("spark.tillstream.splitGroupsAbove", "24")
    yield
    spark.conf.unset("spark.tillstream.splitGroupsAbove")


@pytest.fixture
def awkward_data(spark, awkward_folder):
    from tests.support import Dataset

    return Dataset(spark, awkward_folder)


def get_dataset_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of datasets")
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture
def sample_data(spark):
    """Return a dataset large enough for statistical checks."""
    from tests.support import Dataset

    return Dataset(spark, get_dataset_dir("sf0.01"))


@pytest.fixture
def data(request, spark):
    from tests.support import Dataset

    if request.param == EDGE_CASE_DATASET:
        request.getfixturevalue("tiny_groups")
        return request.getfixturevalue("awkward_data")
    return Dataset(spark, get_dataset_dir(request.param))
