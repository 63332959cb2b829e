"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from coembed.plans import limits
from coembed.session import build_session
from tests import datasets

# Thresholds low enough that a few dozen rows trigger the query plans for large, skewed tables.
LARGE_TABLE_OPTIONS = {
    limits.BROADCAST_BYTES.option: "0",
    limits.GROUP_ROWS.option: "8",
    limits.TILE_BYTES.option: "8000",
    limits.BLOCK_ROWS.option: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[8]",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("coembed-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def options(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_options(overrides):
        for option, value in overrides.items():
            original_conf.setdefault(option, spark.conf.get(option, None))
            spark.conf.set(option, str(value))

    yield set_options
    for option, value in original_conf.items():
        if value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, value)


@pytest.fixture
def large_plans(options):
    options(LARGE_TABLE_OPTIONS)


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return datasets.write_folder(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return datasets.write_folder(tmp_path_factory.mktemp("empty"), {})
