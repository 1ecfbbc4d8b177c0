"""Helpers to compare Spark results with plain-SQL results computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ontime", "segment_traffic", "feed_lines", "trip_requests", "route_items", "trip_items"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def same_rows(actual, expected, rel=1e-9, abs_=1e-9, ordered=False) -> tuple[bool, str]:
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y):
            return False, f"row {i} width {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i}: {x} != {y}"
            elif u != v:
                return False, f"row {i}: {x} != {y}"
    return True, ""
