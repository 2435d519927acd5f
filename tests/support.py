"""Helpers for comparing DataFrames with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("browser_raw", "location_raw", "device_raw", "geo_raw", "metric_samples", "statsd_lines", "alert_rules")


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normal(v):
    """A comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(normal(x) for x in r) for r in values)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame and the statement give the same columns and the same multiset of rows."""
    got = df.collect()
    cur = con.execute(sql)
    want = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    a, b = rows(got), rows(want)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert not only_spark and not only_sql, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
