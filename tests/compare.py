"""Order-insensitive comparison of a Spark result with a SQL engine's result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    """Same columns (by name, in order) and the same multiset of rows."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(f"only in spark: {sorted(gs - ws, key=_key)[:5]}\n"
                             f"only in sql: {sorted(ws - gs, key=_key)[:5]}")
