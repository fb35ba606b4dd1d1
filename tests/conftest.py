"""Shared fixtures: a local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR.
"""

import os
import shutil
import tempfile

import duckdb
import pytest

from mercadia.session import create_session

RAW_TABLES = [
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
    "etl_runs",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="mercadia-test-")
    session = create_session(
        "local[*]",
        app_name="mercadia-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": work,
            "spark.sql.warehouse.dir": f"{work}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)


def duck_for(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``raw_dir`` as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con
