import os

import pytest

from feedlake.operators.bounds import BROADCAST_LIMIT_SETTING
from feedlake.session import build_session
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import session_settings, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many short queries, so the JVM's optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("feedlake tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the sample dataset, which covers six days of a small network."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a warehouse factory that takes rows by table name. Omitted tables are empty."""

    def make_warehouse(**tables):
        return Warehouse(
            spark, write_warehouse(tmp_path_factory.mktemp("warehouse"), **tables)
        )

    return make_warehouse


@pytest.fixture
def without_broadcasts(spark):
    """Disable size-based broadcasts by treating every table as over the threshold."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
