"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from accountpulse.session import local_session
from accountpulse.sources.writers import WAREHOUSE_CONF

BASE_TABLES = ("companies", "usage_monthly", "support_monthly", "billing_monthly", "churn_events", "rate_card")
SHARED_TABLES = ("customer", "orders", "lineitem")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="accountpulse-test-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    session.conf.set(WAREHOUSE_CONF, f"{scratch}/tables")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BASE_TABLES + SHARED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)
    finally:
        con.close()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "date") and not hasattr(b, "date"):
        return False
    return a == b or str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows (order ignored), floats equal within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r} in {ra} vs {re_}"


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)
