"""Result comparison for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(value):
    """A hashable, order-comparable form of a result value."""
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, value)
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, float(f"{value:.10g}"))
    if isinstance(value, int):
        return (2, value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, value.isoformat())
    if isinstance(value, dict):
        return (4, tuple(norm(v) for v in value.values()))
    if hasattr(value, "asDict"):
        return (4, tuple(norm(v) for v in value))
    if isinstance(value, (list, tuple)):
        return (5, tuple(norm(v) for v in value))
    return (6, str(value))


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a), sorted(e)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  got      {x}\n  expected {y}"
