"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
os.environ.setdefault("TZ", "UTC")


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import build_session

    session = build_session(
        app_name="riskloom-tests", master="local[*]", shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        current = session.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    root = data_dir() / "odd"
    if not root.exists():
        root = data_dir().parent / "odd"
    return str(root)


@pytest.fixture(scope="session")
def medium_root() -> str:
    return str(data_dir() / "sf0.01")
