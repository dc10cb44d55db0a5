"""Shared pytest fixtures for the Spark session, stores and data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tripmetrics.jobs.refresh import refresh_summaries
from tripmetrics.jobs.setup import import_trips
from tripmetrics.operators.joins import BROADCAST_LIMIT, ROWS_PER_KEY
from tripmetrics.schemas import PAYMENT_TYPES, TRIPS, ZONES
from tripmetrics.session import build_session
from tripmetrics.sources.dataset import read_table
from tripmetrics.sources.store import Store

_FAST_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"

# On small inputs, runtime is dominated by code generation, opening files and allocating memory pages.
_SMALL_DATA_CONF = {
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.shuffle.checksum.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session that retries failed tasks once, in a time zone whose DST changes must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            **_SMALL_DATA_CONF,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Duser.timezone=Asia/Kolkata -Dderby.system.home={tmp_dir}",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config for one test. Keys are unset on teardown, so only override those at their default."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins and treat any key with more than 20 rows as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT, -1)
    configure(ROWS_PER_KEY, 20)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(tmp_path) -> str:
    """Create an empty landing directory."""
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset with 28,000 trips."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory of small edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Run a test against both the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_store(spark, awkward_dir) -> Store:
    """Load the edge-case tables into a store and refresh its summaries."""
    store = Store.scratch(spark, "awkward")
    import_trips(store, read_table(spark, awkward_dir, TRIPS))
    for lookup in (ZONES, PAYMENT_TYPES):
        store.append(lookup, read_table(spark, awkward_dir, lookup))
    refresh_summaries(store)
    return store
