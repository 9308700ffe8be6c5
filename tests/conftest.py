"""Shared Spark session and input folders for the tests.

Tests read the generated tables from the folder named by TEST_DATA_DIR (holding
sf0.001, sf0.01 and sf0.1) and build their own small tables where they need
exact cases.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.edge_tables import write_edge_tables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("profit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return f"{data_dir}/../odd" if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("edge"))
    write_edge_tables(spark, folder)
    return folder
