"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ledgerflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
