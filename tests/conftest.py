"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from limnos.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="limnos-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        spark__checkpoint__dir=os.path.join(work_dir, "checkpoints"),
        spark__limnos__output__dir=os.path.join(work_dir, "output"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
