"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.  The session runs in a non-UTC time
zone on purpose: every UTC text the library writes must not depend on it.
"""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Row, SparkSession

# collected timestamps are converted in the process time zone; keep it UTC
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("docshift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def norm(value):
    """A comparable, hashable form of a collected value (Spark or DuckDB)."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("dec", Decimal(value).normalize() if value != 0 else Decimal(0))
    return value


def multiset(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)
