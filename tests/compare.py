"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        # pandas reads SQL dates as midnight timestamps; types are checked elsewhere
        return dt.datetime.combine(v, dt.time(0))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def rows_of(obj, columns) -> list[tuple]:
    if isinstance(obj, pd.DataFrame):
        obj = obj[columns]
        return [tuple(_norm(v) for v in r) for r in obj.itertuples(index=False, name=None)]
    return [tuple(_norm(r[c]) for c in columns) for r in obj]


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, columns, tol: float = 1e-9) -> None:
    """Multiset equality of two row collections, floats within ``tol``."""
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n  spark   {x}\n  expected {y}")
