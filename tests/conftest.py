import os
import tempfile

import duckdb
import pytest

from reqlake.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["requests", "raw_requests", "check_rules", "load_runs"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reqlake-test-checkpoints-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_for_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each pandas frame registered as a view."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con
