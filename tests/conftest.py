"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest

from gridsnap.session import build_session
from gridsnap.sources.catalog import TableRoot
from tests.world import SyntheticDataset

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn1g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the ten-portal sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def world():
    """Generate a small random dataset with many ties, nulls, duplicates and unexpected values."""
    return SyntheticDataset(seed=7)


@pytest.fixture(scope="session")
def world_dir(world, tmp_path_factory):
    return world.write(tmp_path_factory.mktemp("world"))


@pytest.fixture
def tables(spark, tmp_path):
    """Return an empty table root."""
    return TableRoot(spark, str(tmp_path / "root"))
