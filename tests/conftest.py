"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from swipewatch.operators import sequences
from swipewatch.session import build_session
from swipewatch.storage.warehouse import Warehouse
from tests import tangled
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose any dependence on it.
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # As on a cluster, Python workers cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tangled"), **tangled.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def thin_slices(spark, monkeypatch):
    """Lower the slicing thresholds so that even keys with few rows are split into small slices."""
    monkeypatch.setattr(sequences, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(sequences, "SLICES_PER_PARTITION", 32)
    with settings(spark, {sequences.MIN_SLICE_ROWS_SETTING: "1"}):
        yield
