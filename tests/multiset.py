"""Multiset comparison of result rows (duplicates matter)."""

import collections
import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = bag(got), bag(expected)
    assert g == e, f"only got: {list((g - e).items())[:3]} only expected: {list((e - g).items())[:3]}"
