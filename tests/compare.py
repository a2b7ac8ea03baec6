"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS FROM read_parquet('{os.path.join(folder, file)}')")
    return con


def _norm(v):
    if v is None:
        return ("~none",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return ("~dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", float(f"{v:.9g}"))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, v)
    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.toArrow().to_pylist() for r in [tuple(r.values())]]


def duck_rows(con, sql: str):
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(_norm(v) for v in r.values()) for r in table.to_pylist()]


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
