"""Shared pytest fixtures, including the Spark session and the edge-case dataset."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tickerloom.sinks.store import QuoteStore
from tickerloom.workspace import scratch_scope

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with DST to verify that timestamps do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # The remaining settings only speed up tests on small tables.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@pytest.fixture(scope="session")
def spark_session():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONFIG).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark(spark_session):
    with scratch_scope(spark_session):
        yield spark_session


@pytest.fixture
def store(spark, tmp_path):
    return QuoteStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
