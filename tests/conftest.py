"""Shared fixtures for the local Spark session and test data sources."""

import pytest

from martwright.operators.joins import BROADCAST_SETTING
from martwright.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import sample_source, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a dedicated checkpoint directory, as on a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "martwright tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins and partition coalescing so small tables behave like large ones."""
    overrides = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def target(tmp_path):
    """Return an unused output path for published tables."""
    return str(tmp_path / "target")


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes a source from partial rows per table; other tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def sample():
    """Return the medium-sized sample source."""
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small source with many nulls, duplicates, ties and boundary values."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a source in which every table is empty."""
    return write_source(tmp_path_factory.mktemp("empty"), {})
