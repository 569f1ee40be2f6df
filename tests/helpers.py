"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        # A struct: its field values in declared order, as Spark rows give them.
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, sql: str, base_dir: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, base_dir)
    if ordered:
        assert got == want
        return
    g, w = collections.Counter(got), collections.Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:3]} "
        f"extra {list(extra.items())[:3]}"
    )
