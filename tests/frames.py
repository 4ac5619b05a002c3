"""Comparing a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x, digits) for x in v.asDict().values())
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def rows(values, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    got = dict(zip(rel.columns, range(len(rel.columns))))
    data = rel.fetchall()
    return rows([tuple(r[got[c]] for c in columns) for r in data], digits)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    expected = duck_rows(con, sql, df.columns, digits)
    actual = spark_rows(df, digits)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference: spark {a} vs sql {e}"
