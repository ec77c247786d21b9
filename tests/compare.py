"""Comparing Spark results with SQL statements run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("taxi_trips", "company_spellings", "community_areas", "extract_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        # pandas turns SQL dates into midnight timestamps; compare dates that way.
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, sql: str, root: str, *, ordered: bool = False) -> int:
    """Assert a Spark DataFrame equals the SQL's result (same columns, same rows as a
    multiset; in the same order when ``ordered``). Returns the row count."""
    cur = duck(root).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
