"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from clickflow.session import build_session

TABLES = ["click_events", "click_log", "click_topic", "text_lines", "int_feed", "readings"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clickflow-tests", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    return con


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)
