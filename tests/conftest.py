"""Shared fixtures: one local Spark session with its own warehouse and checkpoint folders."""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from basketlens.schemas import EVENT_SCHEMA, ITEM_SCHEMA
from basketlens.session import build_session

BASE = datetime(2022, 10, 1)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "basketlens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def at(seconds: float) -> datetime:
    """A time ``seconds`` after 2022-10-01 00:00:00."""
    return BASE + timedelta(seconds=seconds)


def days_ago(anchor: datetime, days: float) -> datetime:
    return anchor - timedelta(days=days)


@pytest.fixture
def events_df(spark):
    def make(rows):
        return spark.createDataFrame(rows, EVENT_SCHEMA)
    return make


@pytest.fixture
def items_df(spark):
    def make(rows):
        return spark.createDataFrame(rows, ITEM_SCHEMA)
    return make
