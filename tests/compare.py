"""Helpers to compare a Spark result with a DuckDB statement or expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, dt.date) for v in s.dropna().head(5)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def spark_rows(df) -> pd.DataFrame:
    return _normalize(df.toPandas())


def duck_rows(con, sql: str) -> pd.DataFrame:
    return _normalize(con.execute(sql).df())


def _same(a, b, rel) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b)
    if isinstance(a, float) or isinstance(b, float):
        if b is None or pd.isna(b):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "tolist") and not isinstance(a, str):
        a = a.tolist()
    if hasattr(b, "tolist") and not isinstance(b, str):
        b = b.tolist()
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    w = want[list(got.columns)].sort_values(key, kind="mergesort").reset_index(drop=True)
    dup = g.duplicated(key).sum()
    assert dup == 0, f"{dup} duplicate keys"
    bad = []
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if not _same(a, b, rel):
                bad.append((c, {k: g[k][i] for k in key}, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
