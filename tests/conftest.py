"""Shared fixtures: one local Spark session and the folder holding the sample tables."""

from __future__ import annotations

import os

import pytest

from stockpulse.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("stockpulse-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)
