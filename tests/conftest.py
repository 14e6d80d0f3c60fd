"""Shared fixtures: one local Spark session, table folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from jobscope.session import build_session

TABLES = ["sensor_readings", "job_records", "sensor_catalog", "job_log", "labelled_sequences",
          "sequence_lines", "history_lines", "series_scores"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="jobscope-test-ckpt-")
    s = build_session("jobscope-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.checkpoint.dir": ckpt,
                            "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, sql: str, folder: str, tol: float = 1e-6):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    con = duck(folder)
    want_df = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    want = rows_of(want_df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                # Both sides were rounded to 6 places, so allow one rounding quantum.
                assert abs(a - b) <= tol * max(1.0, abs(b)) + 1e-6, (g, w)
            else:
                assert a == b, (g, w)


def assert_same_sparse(spark_df, sql: str, folder: str, value_col: str = "value", tol: float = 1e-6):
    """Row counts agree, and the rows with a non-NULL value agree exactly."""
    from pyspark.sql import functions as F
    con = duck(folder)
    n_want = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    assert spark_df.count() == n_want
    cols = spark_df.columns
    nn = spark_df.where(F.col(value_col).isNotNull())
    assert_same(nn, f"SELECT {', '.join(cols)} FROM ({sql}) WHERE {value_col} IS NOT NULL", folder, tol)
