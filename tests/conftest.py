"""Shared fixtures: one local Spark session with a fresh checkpoint folder, and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskloom.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("riskloom-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table folder next to the scale folders")
    return path


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's written output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
