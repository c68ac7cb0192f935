"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import os

import pytest

from tessera.config import build_session

PROJECT_TABLES = [
    "marketplace_actions", "card_transactions", "card_json_lines",
    "loan_manifest", "auto_loan_lines", "recipes",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="tessera-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR", "")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """The sf0.01 tables, used for checks against reference SQL."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeats and repeated keys."""
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
