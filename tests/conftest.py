"""Shared pytest fixtures for the SparkSession and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tillhouse.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_data, tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(
        sample_data / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(sample_data, tmp_path_factory) -> str:
    return datasets.write_empty_dataset(
        sample_data / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over sample data with edge-case rows added and empty copies of its tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def large_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["awkward", "empty", "large"])
def sketched_dir(request) -> str:
    """Like ``data_dir``, plus a dataset that exceeds sketch capacity to force approximation."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))
