"""Comparison of Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ["card_transactions", "customer_master", "marketing_campaigns"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, 0.0, "") if v is None else ((1, float(f"{v:.12g}"), "") if isinstance(v, float) else (2, 0.0, str(v))) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql, rel=1e-9):
    """The DataFrame and the SQL result hold the same rows (columns in the same order)."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
