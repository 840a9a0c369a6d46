"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chainsift.session import build_local_session
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_local_session(cores=4, memory="3g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["broadcast", "salted"])
def any_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test with the default config and again with the large-table code paths forced."""
    with settings(spark, LARGE_DATA_CONF if request.param == "salted" else {}):
        yield
