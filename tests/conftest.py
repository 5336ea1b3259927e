"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardwatch-tests-")
    session = build_session("local[4]", "cardwatch-tests", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return os.path.dirname(spark.conf.get("spark.checkpoint.dir"))
