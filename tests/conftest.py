"""Shared pytest fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests import brute_force
from tests.support import History, run_sql
from tillwise import runtime
from tillwise.queries.features import RFM_TABLE_SQL


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with runtime.build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def tables(request: pytest.FixtureRequest) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def history(tables: str) -> History:
    """Return the sample customers' ids and raw and scaled RFM features, sorted by id and computed without Spark."""
    rows = np.array(sorted(run_sql(RFM_TABLE_SQL, tables)[1]))
    return History(
        rows[:, 0].astype(int), rows[:, 1:], brute_force.scale_rfm(rows[:, 1:])
    )


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the broadcast row threshold to zero so that tables are treated as too large to broadcast."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
