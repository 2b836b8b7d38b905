"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from carestar.sources.schemas import FEEDS, SOURCE_ORDER


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    return v


def spark_rows(df) -> list:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(sf_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in list(SOURCE_ORDER) + list(FEEDS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(norm(x) for x in r) for r in rows]


def same_multiset(a: list, b: list) -> tuple:
    ca, cb = Counter(a), Counter(b)
    return ca == cb, list((ca - cb).items())[:5], list((cb - ca).items())[:5]


def as_naive(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v
