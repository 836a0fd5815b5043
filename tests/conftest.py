import os

import pytest
from pyspark.sql import SparkSession

from stallbook.sources.store import Store
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC, to catch zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic cluster-scale plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "my store 100%"))


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
