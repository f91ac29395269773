"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, columns, digits: int = 6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _close(got, want) -> bool:
    """Same rows up to float noise: values compared with a relative tolerance."""
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=1e-7, abs_tol=2e-6):
                    return False
            elif isinstance(a, tuple) and isinstance(b, tuple):
                if len(a) != len(b) or not all(
                    (x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-7, abs_tol=2e-6))
                    for x, y in zip(a, b)
                ):
                    return False
            elif a != b:
                return False
    return True


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(df, con, sql: str, digits: int = 6, allow_empty: bool = False):
    expected, cols = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalise(spark_rows(df), cols, digits)
    want = normalise(expected, cols, digits)
    if not allow_empty:
        assert want, "oracle returned no rows"
    if got != want and not _close(got, want):
        gs, ws = set(got), set(want)
        missing = sorted(ws - gs, key=str)[:5]
        extra = sorted(gs - ws, key=str)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
