"""Shared fixtures: one local Spark session, the test tables, and a DuckDB oracle.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from vitrine.model import RAW_TABLES
from vitrine.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="vitrine-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else v if v is not None else 0)
                 if not isinstance(v, str) else (False, v) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, ordered=False, rel=1e-9, abs_tol=1e-6):
    """Compare two lists of row tuples, floats within tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(str(_sort_key([v])) for v in r))
        want = sorted(want, key=lambda r: tuple(str(_sort_key([v])) for v in r))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
                    and not isinstance(a, bool) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {j}: {a} != {b}\n got={g}\nwant={w}"
            else:
                assert a == b, f"row {i} col {j}: {a!r} != {b!r}\n got={g}\nwant={w}"


@pytest.fixture
def oracle():
    """Check a DataFrame against reference SQL over the same raw root."""
    def check(df, sql, root, ordered=False):
        con = duck(root)
        want = rows_of_duck(con, sql)
        got = rows_of_spark(df)
        assert_same_rows(got, want, ordered=ordered)
        return got
    return check
