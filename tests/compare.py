"""Compare a Spark result with a DuckDB result as keyed row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return _rows([dict(zip(names, t)) for t in res.fetchall()], columns)


def assert_same_rows(actual, expected, key_idx=None):
    """Equal as multisets; floats within 1e-6 absolute.  Rows are matched on
    the non-float columns (or ``key_idx``) and compared field by field."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"

    def sort_key(row):
        idx = key_idx if key_idx is not None else [
            i for i, v in enumerate(row) if not isinstance(v, float)]
        return tuple((x is None, repr(x)) for x in (row[i] for i in idx))

    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    for ra, re_ in zip(a, e):
        assert _close(ra, re_), f"row {ra} != expected {re_}"


def assert_matches_sql(df, con, sql, key_columns):
    columns = df.columns
    key_idx = [columns.index(k) for k in key_columns]
    assert_same_rows(spark_rows(df, columns), duck_rows(con, sql, columns), key_idx)
