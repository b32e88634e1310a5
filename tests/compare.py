"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "new_readings", "upload_lines", "record_events"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC") if v.tzinfo is not None else v.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict)) and pd.isna(v)) else v)
                         for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, check_names: bool = True):
    left = spark_df.toPandas()
    if check_names:
        assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert len(left) == len(duck_df), f"row count {len(left)} != {len(duck_df)}"
    a = sorted(_rows(left), key=_key)
    b = sorted(_rows(duck_df), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"


def plain_ridge(x, y, penalty):
    """Ridge as ordinary least squares with one added row per coefficient."""
    centred = np.vstack([x - x.mean(axis=0), math.sqrt(penalty * len(x)) * np.eye(x.shape[1])])
    found = np.linalg.lstsq(centred, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10)[0]
    return np.append(y.mean() - x.mean(axis=0) @ found, found)
