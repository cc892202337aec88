"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the scaled test tables comes from TEST_DATA_DIR.
Stored tables and checkpoints go to a fresh temporary folder per run,
set only where the session does not name one already.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from campusflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="campusflow-test-")
    session = build_session("local[4]", "campusflow-tests", 8, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "campusflow.warehouse.dir": os.path.join(scratch, "campusflow"),
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
