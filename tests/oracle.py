"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def assert_same_rows(df, root: str, sql: str, digits: int = 6) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows (same column names)."""
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x, digits) for x in r) for r in expected), key=repr)
    if got != want:
        only_got = set(got) - set(want)
        only_want = set(want) - set(got)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark {list(only_got)[:3]}; "
                             f"only sql {list(only_want)[:3]}")
    return len(got)
