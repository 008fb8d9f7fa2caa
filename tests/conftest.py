import pytest
from pyspark.sql import SparkSession

from fareband.operators.sizing import SMALL_TABLE_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    get_test_data_dir,
    local_session,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark):
    """Force every operator to use its large-table code path, across multiple partitions."""
    settings = {
        SMALL_TABLE_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
