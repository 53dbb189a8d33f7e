"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tripworks.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tripworks-test-ckpt-")
    warehouse = tempfile.mkdtemp(prefix="tripworks-test-wh-")
    session = build_session(master="local[8]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": ckpt,
        "spark.sql.warehouse.dir": warehouse,
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripworks-test-")
