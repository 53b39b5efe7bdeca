"""Compare a Spark result with the same result stated as DuckDB SQL.

The input tables are registered in DuckDB as views under their own names;
results are compared as multisets, with doubles equal within a relative
1e-9. NaN equals NaN only, not NULL.
"""

import datetime as dt
import math

import duckdb

TABLES = (
    "listings", "watchlists", "landed_bars", "bar_store",
    "vendor_history", "bar_messages", "trade_ticks", "trading_hours",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def sort_key(row):
    """Orders rows that may hold NULL and NaN beside values."""
    plain = [round(x, 6) if isinstance(x, float) else x for x in row]
    return tuple((x is None, x == "NaN", "" if x in (None, "NaN") else x) for x in plain)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if "NaN" in (a, b):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, max_report=5):
    """Assert ``df`` and ``sql`` hold the same rows (columns in the same order)."""
    got = sorted(spark_rows(df), key=sort_key)
    want = sorted(duck_rows(con, sql), key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
