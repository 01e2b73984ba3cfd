"""Closed time intervals over tweet creation time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = "%Y%m%d%H%M%S"


def parse_bound(value) -> dt.datetime:
    """A bound as an aware UTC datetime, from a datetime or a compact ``yyyyMMddHHmmss`` string.

    Naive datetimes are read as UTC.  A malformed string raises ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, str):
        text = value.strip()
        for fmt in (_COMPACT, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
            try:
                return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
    raise ValueError(f"not a time bound: {value!r}")


def in_interval(c: Column, start, end) -> Column:
    """``start <= c <= end``: both ends inclusive, null never matches, reversed bounds match nothing."""
    lo, hi = parse_bound(start), parse_bound(end)
    return c.between(F.lit(lo), F.lit(hi))
