"""Rows of DataFrames in forms that tests can compare."""

from __future__ import annotations


def rows(df, *columns):
    """Sorted plain tuples of ``df`` (all columns, or the named ones)."""
    cols = list(columns) or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _norm(v):
    import datetime as dt

    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(values):
    """Order-insensitive multiset of rows, floats rounded, timestamps in naive UTC."""
    from collections import Counter

    return Counter(tuple(_norm(x) for x in r) for r in values)
