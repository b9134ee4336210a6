"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.feed import write_dataset
from tests.odd_feed import generate_edge_case_tables

# The tests run thousands of tiny jobs, so low compilation overhead matters more than optimized code.
QUICK_START = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a non-UTC time zone to expose time zone dependencies. Failed tasks are retried once."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=settings | QUICK_START)
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """A session with automatic broadcast joins and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Path to the sample dataset of about 1,700 messages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_data():
    """Path to the sample dataset of about 17,000 messages, for testing estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to a small edge-case dataset with many nulls, ties, duplicates and malformed records."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
