"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ("reviews", "product_meta", "review_lines", "scaler_stats")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x, places) for x in r) for r in cur.fetchall()), key=_key)
    return cols, rows


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols, expected = duck_rows(con, sql, places)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, places)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"first differing row:\n spark {a}\n duck  {b}"
