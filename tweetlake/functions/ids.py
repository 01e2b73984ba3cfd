"""Identifiers derived from request data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added tweets get ids in [100000, 10^18]: 100000 plus the first 15 hex digits
# of the MD5 of the request id, modulo 10^18 - 99999.
ID_OFFSET = 100_000
ID_MODULUS = 10**18 - 99_999


def derived_tweet_id(request_id: Column) -> Column:
    """Tweet id for an add request, stable across retries of the same request."""
    h = F.conv(F.substring(F.md5(request_id), 1, 15), 16, 10).cast("decimal(20,0)")
    return (F.lit(ID_OFFSET) + F.pmod(h, F.lit(ID_MODULUS).cast("decimal(20,0)"))).cast("bigint")


def parse_target_id(c: Column) -> Column:
    """A request's target tweet id: blanks trimmed, optional sign, ASCII digits, 64-bit range."""
    trimmed = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))
