import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aspectflow.cluster import BROADCAST_LIMIT_CONF_KEY
from aspectflow.models.store import ModelStore
from aspectflow.session import build_session
from tests import odd_tables
from tests.support import session_settings, write_tables

# The tests run many small query plans, which are too short-lived to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
        # On a local disk, the default checkpoint file manager spawns several processes per file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repository so that, as on a cluster, the Python workers cannot import the package.
    with chdir(scratch_dir):
        session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of edge-case rows. Each table's rows are shuffled across three files."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with models and a registry, but no reviews, messages, files or outputs."""
    model_tables = ("model_versions", "model_artifacts", "model_weights")
    tables = {
        name: rows if name in model_tables else []
        for name, rows in odd_tables.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test against both the regular and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def store(spark: SparkSession, odd_dir: str) -> ModelStore:
    return ModelStore.from_tables(spark, odd_dir)


@pytest.fixture
def nothing_fits(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting for every table."""
    with session_settings(
        spark,
        {BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
