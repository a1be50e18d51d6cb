import os
from pathlib import Path

import pytest

from chaintally.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from chaintally.session import build_session
from chaintally.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs that are too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark):
    """Return a session with a hot-key threshold low enough to trigger on small tables."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, 6)
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
