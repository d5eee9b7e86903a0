import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.stores import GOLDEN_TABLES, EdgeCaseShopGenerator, make_shop, write_store
from tillwise import Shop, build_session
from tillwise.session import fork


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = SparkSession.getActiveSession() or build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def configured(spark) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for sessions with config overrides, leaving the shared session unchanged."""

    def make_session(overrides: dict[str, str]) -> SparkSession:
        session = fork(spark)
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return make_session


@pytest.fixture(scope="session")
def scattered(configured) -> SparkSession:
    """Return a session that mimics large inputs: no partition coalescing or auto-broadcast joins."""
    return configured(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def background() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to run a module's slow jobs concurrently, as small Spark jobs mostly wait."""
    pool = ThreadPoolExecutor(8)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_store() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample stores")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def stores(request, awkward_store, empty_store) -> dict[str, str]:
    """Return the directories of the available stores, keyed by fixture name."""
    store_dirs = {"awkward_store": awkward_store, "empty_store": empty_store}
    if "TEST_DATA_DIR" in os.environ:
        store_dirs["sample_store"] = request.getfixturevalue("sample_store")
    return store_dirs


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseShopGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_store(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("golden"), **GOLDEN_TABLES)


@pytest.fixture(scope="session")
def golden(spark) -> Shop:
    return make_shop(spark, **GOLDEN_TABLES)
