"""Row-multiset comparison of a Spark result with a DuckDB reference query.

Rows are sorted on a coarse rendering (floats to four decimals) and then
compared value by value, floats with a relative tolerance, because sums of
doubles may differ in their last bits between engines.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("readings", "uploads", "stations", "regions", "station_pairs")


def duck(root: str):
    """DuckDB connection with the landing tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def _sorted(rows):
    rows = [tuple(_plain(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def rows_of_spark(df):
    return _sorted(df.collect())


def rows_of_duck(con, sql):
    return _sorted(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    """The Spark result and the SQL result hold the same rows, in any order."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_frames_equal(got, want):
    """Two Spark frames hold the same rows, in any order."""
    g = _sorted(got.collect())
    w = _sorted(want.select(*got.columns).collect())
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
