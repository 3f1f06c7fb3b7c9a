"""Comparison of a Spark result with the rows of a SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in data]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, con, sql):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        only_got = [r for r in got_s if r not in ws][:5]
        only_want = [r for r in want_s if r not in gs][:5]
        raise AssertionError(f"{len(got_s)} vs {len(want_s)} rows; only spark: {only_got}; only sql: {only_want}")
