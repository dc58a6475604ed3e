"""Shared fixtures: one local Spark session, the stored tables, and small event builders."""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers started by Spark import the package too.
os.environ["PYTHONPATH"] = ROOT + (os.pathsep + os.environ["PYTHONPATH"] if os.environ.get("PYTHONPATH") else "")

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="sequin-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sequin-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", work)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def logins_df(spark, rows):
    """Login events from ``(event_id, user_id, status, seconds, ip[, ingest seconds])``."""
    from sequin.sources.events import LOGIN_SCHEMA

    data = []
    for r in rows:
        eid, user, status, sec, ip = r[:5]
        ingest = r[5] if len(r) > 5 else (sec if sec is not None else 0)
        data.append((eid, user, status, None if sec is None else at(sec), ip, at(ingest)))
    return spark.createDataFrame(data, LOGIN_SCHEMA)


def transactions_df(spark, rows):
    """Transactions from ``(event_id, user_id, amount, seconds[, type])``."""
    from sequin.sources.events import TRANSACTION_SCHEMA

    data = [(r[0], r[1], r[2], r[4] if len(r) > 4 else "PAYMENT", at(r[3])) for r in rows]
    return spark.createDataFrame(data, TRANSACTION_SCHEMA)


def pairs(df, first="first_event_id", last="last_event_id"):
    return sorted((r[first], r[last]) for r in df.collect())
