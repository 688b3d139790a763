"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 0:
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (False, f"{0.0 if abs(x) < 1e-6 else x:.5g}")
        return (x is None, str(x))
    return tuple(k(x) for x in row)


def rows(df: pd.DataFrame):
    return sorted((tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False)), key=_sort_key)


def _same(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, digits: int | None = None):
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows(left), rows(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    if digits is not None:
        rel = max(rel, 10.0 ** (1 - digits))
    for x, y in zip(a, b):
        assert _same(x, y, rel), (x, y)
