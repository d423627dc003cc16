"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import pytest
from landing_views import data_dir

from comptoir.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
