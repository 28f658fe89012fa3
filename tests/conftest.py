"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os

import pytest

from mortality_panel.session import local_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session("mortality_panel_tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
