"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(mine, theirs, rel: float = 1e-9) -> None:
    """Order-insensitive comparison of two row lists, floats to a relative tolerance."""
    a = sorted((tuple(normalise(v) for v in r) for r in mine), key=_sort_key)
    b = sorted((tuple(normalise(v) for v in r) for r in theirs), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
