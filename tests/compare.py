"""Comparison of Spark results with reference results."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, (int, Decimal)):
        return ("num", round(float(v), 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    return ("str", str(v))


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples: numbers to 9 decimals, times as ISO text."""
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False, label: str = "") -> None:
    """Equal as multisets (or as sequences when ``ordered``)."""
    a, e = normalise(actual), normalise(expected)
    if not ordered:
        a, e = sorted(a), sorted(e)
    assert len(a) == len(e), f"{label}: {len(a)} rows against {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{label}: row {i} differs\n  spark:     {x}\n  reference: {y}"
