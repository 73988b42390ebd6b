"""Row-multiset comparison of a Spark result with a DuckDB result.

Rows are normalised (decimals and doubles to floats, dates to text), sorted
and compared pairwise; floats agree within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-6
ABS_TOL = 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 3):020.3f}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        if math.isnan(a) and math.isnan(float(b)):
            return True
        return math.isclose(a, float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(b, float) and isinstance(a, (int, float)) and not isinstance(a, bool):
        return _same(b, a)
    return a == b


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def rows_match(left, right, ordered=False) -> str | None:
    """None when the row lists agree, else a short description of the first difference."""
    if len(left) != len(right):
        return f"{len(left)} rows vs {len(right)} rows"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None


def assert_same_rows(spark_df, con, sql, ordered=False):
    problem = rows_match(spark_rows(spark_df), duck_rows(con, sql), ordered)
    assert problem is None, problem
