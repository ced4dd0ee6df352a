"""Shared fixtures for the Spark session and the sample, edge-case and empty input tables."""

import os

import pytest

from starwright.operators.lookup import BROADCAST_LIMIT_SETTING
from starwright.operators.numbering import MIN_RANGE_BYTES_SETTING
from starwright.session import get_local_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark):
    """Force the large-data code paths: no broadcast joins, many ranges and no partition coalescing."""
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "0",
            MIN_RANGE_BYTES_SETTING: "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")
