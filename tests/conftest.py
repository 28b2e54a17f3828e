import os
from pathlib import Path

import pytest

from tallymart import runtime
from tallymart.session import build_session
from tallymart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallymart tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    with runtime.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
