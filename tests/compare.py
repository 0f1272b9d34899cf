"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "stations",
    "region_stations",
    "responses",
    "snapshots",
    "statuses",
    "sensors",
    "readings",
    "weather_export",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def assert_same_rows(got, want, key_len=None):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = key_len or (len(got[0]) if got else 0)
    got = sorted(got, key=lambda r: _key(r[:k]) + _key(r))
    want = sorted(want, key=lambda r: _key(r[:k]) + _key(r))
    for g, w in zip(got, want):
        assert _same(g, w), f"\n got: {g}\nwant: {w}"
