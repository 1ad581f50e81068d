"""Shared fixture: one local Spark session for the library tests."""

from __future__ import annotations

import tempfile

import pytest

from tierline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tierline-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-test-ckpt-"))
    yield session


@pytest.fixture(scope="module", autouse=True)
def release_cached_frames(spark):
    """Jobs persist intermediate frames; drop them after each test module."""
    yield
    spark.catalog.clearCache()
