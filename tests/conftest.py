"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and ``odd``, the small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from spendscore.session import STORAGE_CONF, build_session

RAW_TABLES = [
    "budget_allocation",
    "budget_breakdown",
    "census_population",
    "mortality_indicators",
    "hospital_outcomes",
    "budget_fragments",
    "health_facilities",
    "health_professionals",
    "national_expenditure",
    "unit_regions",
    "yearly_indicators",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spendscore-tests-")
    session = build_session(
        app_name="spendscore-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            STORAGE_CONF: os.path.join(scratch, "tables"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


def run_duckdb(data_dir: str, sql: str):
    """Run result SQL with every raw table registered as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
