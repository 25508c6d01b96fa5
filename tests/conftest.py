"""Shared fixtures for the Spark session and sample data directories."""

import pytest

from holdfast.session import build_session
from tests.samples import sample_folder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("holdfast tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    """Return the path to sample tables with a few hundred rows."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Return the path to sample tables with a few thousand rows.

    This is enough data to train a model that passes the quality gate.
    """
    return sample_folder("sf0.01")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
