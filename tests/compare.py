"""Comparing Spark results with rows from reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def _round(v, places):
    kind, x = v
    if kind == "num" and x is not None and not math.isnan(x):
        return (kind, round(x, places))
    if kind == "list":
        return (kind, tuple(_round(e, places) for e in x))
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_rows, ref_rows, ordered=False, places=6):
    a = [tuple(_round(_norm(v), places) for v in r) for r in spark_rows]
    b = [tuple(_round(_norm(v), places) for v in r) for r in ref_rows]
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        missing = list((cb - ca).elements())[:5]
        extra = list((ca - cb).elements())[:5]
        assert ca == cb, f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}"


def check_against_sql(df, duck, sql, ordered=False, places=6):
    ref = duck.execute(sql).fetchall()
    got = rows_of(df)
    assert_same(got, ref, ordered=ordered, places=places)
    return got
