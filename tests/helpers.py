"""Comparison helpers for Spark results against expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from marketlens.model import RAW_TABLES


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*RAW_TABLES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the two row lists agree (floats to a relative tolerance), else a message."""
    a = [tuple(_plain(x) for x in r) for r in actual]
    e = [tuple(_plain(x) for x in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(_norm(x) for x in r)))
        e = sorted(e, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i}: {ra} != {re_}"
                    continue
                if math.isnan(x) and math.isnan(y):
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} != {re_}"
            elif x != y:
                return f"row {i}: {ra} != {re_}"
    return None
