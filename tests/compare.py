"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["snapshots", "accounts", "profiles", "follower_pages", "friend_pages", "friend_profiles", "events", "customer"]


def norm(value):
    """Comparable form of a value: UTC-naive instants, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck(folder: str, sql: str, extra_views: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    rows = con.sql(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def same_rows(got: list[tuple], expected: list[tuple]) -> str | None:
    """None when equal as multisets; else a short description of the difference."""
    if got == expected:
        return None
    from collections import Counter

    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:3]
    missing = list((e - g).elements())[:3]
    return f"got {len(got)} rows, expected {len(expected)}; extra {extra}; missing {missing}"
