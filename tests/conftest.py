"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="seatrack-test-")
    session = (SparkSession.builder.master("local[8]").appName("seatrack-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    import datetime as dt
    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.to_pydatetime()
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _row_tuple(row: dict, cols):
    return tuple(_norm(row[c]) for c in cols)


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((_row_tuple(r.asDict(recursive=True), cols) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, base: str, tables: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(base) if f.endswith(".parquet")]
    for name in names:
        # Materialised, because filters pushed into a Parquet scan can misjudge NaN.
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{os.path.join(base, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for rec in cur.fetchall():
        out.append(tuple(_norm(x) for x in rec))
    return cols, sorted(out, key=repr)


def assert_same(df, sql: str, base: str):
    cols, got = rows_of_spark(df)
    dcols, want = rows_of_duckdb(sql, base)
    assert cols == dcols, (cols, dcols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, dict):
        a = tuple(a.values())
    return a == b
