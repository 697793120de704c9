"""Shared fixtures: one local session for the whole run and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from scorehouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scorehouse-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="scorehouse-case-")
