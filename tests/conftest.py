import os
from pathlib import Path

import pytest

from stratamart import Warehouse, build_session
from tests.support import LARGE_DATA_CONF, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_spark(spark):
    """A SparkSession that treats every table as too large to broadcast."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse that is not registered in the catalog."""
    return Warehouse(spark, str(tmp_path), namespace_prefix=None)
