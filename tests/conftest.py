import os
from pathlib import Path

import pytest

from launchyard.session import build_session, overriding
from launchyard.sources.folders import ScratchDir
from launchyard.sources.warehouse import Warehouse
from tests.support.awkward import LARGE_DATA_CONF, generate_edge_case_tables
from tests.support.builders import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory and returns its path."""
    return lambda **tables: write_data(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir
