"""Comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(spark_df):
    return [tuple(r) for r in spark_df.collect()]


def assert_same_rows(actual, expected, digits: int = 6, rel: float = 1e-9, ordered: bool = False):
    """Multiset equality of two row lists, doubles compared to ``digits`` places or
    a relative tolerance ``rel`` (large exact sums go through double)."""
    a = [tuple(_norm(v, digits) for v in r) for r in actual]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=10 ** -digits), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def assert_matches_sql(spark_df, con, sql: str, digits: int = 6, ordered: bool = False):
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of(spark_df), expected, digits=digits, ordered=ordered)
