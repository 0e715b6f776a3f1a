"""Compare a Spark result with a DuckDB reference query over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "film_daily", "area_daily", "film_feed", "area_feed", "online_day", "market_day", "movie_catalog",
    "web_payloads", "title_rules", "province_regions",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("n", None)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "f" and b[0] == "f" and a[1] is not None and b[1] is not None:
            return abs(a[1] - b[1]) <= 1e-7 * max(1.0, abs(a[1]), abs(b[1]))
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` return the same multiset (or sequence) of rows."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g} != {w}"
    return len(got)
