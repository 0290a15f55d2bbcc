"""Comparing a Spark result with the rows DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()  # exact, whatever its scale
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, float, str, bool, dt.date)):
        return v
    return str(v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def rows_match(spark_df, con, sql: str, rel: float = 1e-6):
    """Multiset equality of rows in column order; returns (ok, message)."""
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            return False, f"first differing row: {g} vs {w}"
    return True, ""
