"""Row comparison between a Spark result and reference SQL run in DuckDB, and the fixed-weight models in NumPy."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ("packet_log", "frames", "capture_files", "feature_csv", "model_manifests", "threat_classes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    rows = duck(folder).execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly in Spark: {extra}\nonly in SQL: {missing}"
        )
    return len(got)


def stand_in(x, classes):
    """Scores of the fixed-weight model for one input vector."""
    w = np.array([[(((7 * i + 3 * c) % 11) - 5) / 10 for c in range(classes)] for i in range(len(x))])
    z = np.asarray(x, dtype=np.float64) @ w
    if classes == 1:
        return 1 / (1 + np.exp(-z))
    e = np.exp(z)
    return e / e.sum()
