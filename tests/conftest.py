"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tremorlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they also pick its checkpoint folder.
    ck = tempfile.mkdtemp(prefix="tremorlens-test-")
    s = build_session("local[8]", shuffle_partitions=8, checkpoint_dir=ck)
    yield s
    s.stop()
