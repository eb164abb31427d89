"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare
results with a Spark DataFrame as multisets, with a relative tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("taxi_trips", "legacy_trips", "taxi_zones", "load_audit")


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums of doubles differ in their last digits by row order; dropping those first keeps a value
        # that lies halfway between two roundings from going either way.
        return float(f"{float(f'{v:.13g}'):.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False, digits: int = 9):
    a = [tuple(_norm(v, digits) for v in r) for r in actual]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
