"""Shared fixtures for the Spark session and test datasets."""

import pytest

from tablewright.session import SHARED_FOLDER_SETTING, build_session
from tablewright.sources.store import Store
from tests.awkward import write_edge_case_tables, write_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one retry per task and a DST time zone, which must not affect any result."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = spark.conf.getAll
    overridden_keys = set()

    def override_settings(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield override_settings
    for key in overridden_keys:
        spark.conf.unset(key)
        if key in original_settings:
            spark.conf.set(key, original_settings[key])


@pytest.fixture
def large_cluster(configure):
    """Simulate large tables by disabling automatic broadcast joins and lowering the partition skew threshold."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_tables():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
