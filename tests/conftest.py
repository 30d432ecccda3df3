"""Shared fixtures for Spark sessions and input tables."""

import os
from functools import partial
from pathlib import Path

import pytest

from canvass.session import build_session
from tests.cluster import MANY_TASKS_SETTINGS, count_shuffled
from tests.samples import write_tables

# The tests run thousands of tiny stages, so compilation and bookkeeping dominate the runtime.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn600m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone far from UTC with a DST transition in March."""
    session = build_session(
        "canvass-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **LOW_OVERHEAD_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Provide a session that plans small tables like large ones: many tasks, no auto-broadcast."""
    session = spark.newSession()
    for key, value in MANY_TASKS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def given():
    """Return the directory of the pre-generated test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def make_tables(tmp_path):
    """Return a function that writes rows as input tables, leaving the other tables empty."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def shuffled(spark, tmp_path):
    """Return a context manager factory that tracks shuffle writes per stage."""
    return partial(count_shuffled, spark, tmp_path)
