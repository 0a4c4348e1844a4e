"""Shared pytest fixtures for the Spark session and input tables."""

import pytest

from inkledger import Inputs, Warehouse, build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, sample_folder, sql_settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with one retry per task, a time zone that observes DST, and cross joins disabled."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def shuffled_plans(spark):
    with sql_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample(spark):
    return Inputs(spark, sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory, awkward_rows):
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_rows)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Inputs(spark, write_inputs(tmp_path_factory.mktemp("empty")))
