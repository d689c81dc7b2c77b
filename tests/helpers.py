"""Comparison helpers: Spark results against DuckDB reference SQL, as bags.

Rows are compared as plain Python values so that NULL and NaN stay
distinct; timestamps are compared as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


class Rows:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(_plain(v) for v in r) for r in rows]

    def __len__(self):
        return len(self.rows)


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> Rows:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    if isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, (int, float)):
        return (2, round(float(v), 3))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, tuple):
        return (4, tuple(_sort_key(x) for x in v))
    return (5, str(v))


def _same(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same_bag(actual: Rows, expected: Rows, rtol: float = 1e-9, atol: float = 1e-6):
    """Equal as bags of rows: same columns, same rows with multiplicity, floats close."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))

    def ordered(rows):
        return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))

    ra, rb = ordered(actual.rows), ordered(expected.rows)
    for i, (x, y) in enumerate(zip(ra, rb)):
        for c, a, b in zip(actual.columns, x, y):
            assert _same(a, b, rtol, atol), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"


def assert_matches_sql(df, con, sql: str, **tol):
    assert_same_bag(spark_rows(df), duck_rows(con, sql), **tol)
