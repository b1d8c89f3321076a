"""Shared fixtures for the Spark session, sample datasets and generated test tables."""

import os
from pathlib import Path

import pytest

from depotkit import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tables are tiny, so tests run faster with the C1 JIT compiler than with C2.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Factory that writes rows to a new folder. Omitted tables are empty, omitted fields null."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Apply the large-data Spark configuration for the duration of one test."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)
