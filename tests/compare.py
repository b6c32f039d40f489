"""Result comparison between Spark DataFrames and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, places: int = 6):
    return [tuple(_norm(x, places) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 6):
    return [tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(actual, expected, ordered: bool = False):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i} differs:\n  spark  {a}\n  duckdb {e}"
