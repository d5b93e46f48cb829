"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from creditloom.session import build_session
from tests.awkward_book import (
    make_edge_case_tables,
    make_blank_tables,
    make_uniform_tables,
)
from tests.support import CLUSTER_LIKE_CONFIG, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        yield


@pytest.fixture(scope="session")
def small_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def blank_book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("blank"), make_blank_tables(), files=3)


@pytest.fixture(scope="session")
def uniform_book(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("uniform"), make_uniform_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
