"""Epoch-aligned UTC time buckets.

Buckets are computed on epoch microseconds, so they do not depend on the
session time zone: start inclusive, end exclusive, aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ns_to_micros(ns) -> Column:
    """Epoch nanoseconds to epoch microseconds, floored, in exact integer arithmetic."""
    n = _c(ns)
    return F.call_function("div", n - F.pmod(n, F.lit(1000)), F.lit(1000))


def ns_to_ts(ns) -> Column:
    """Epoch nanoseconds to a timestamp truncated to microseconds."""
    return F.timestamp_micros(ns_to_micros(ns))


def bucket_micros(micros, seconds: int) -> Column:
    step = F.lit(int(seconds) * 1_000_000)
    m = _c(micros)
    return m - F.pmod(m, step)


def bucket(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding timestamp ``ts``."""
    return F.timestamp_micros(bucket_micros(F.unix_micros(_c(ts)), seconds))


def ns_bucket(ns, seconds: int) -> Column:
    """Start of the bucket holding an epoch-nanosecond instant, as a timestamp."""
    return F.timestamp_micros(bucket_micros(ns_to_micros(ns), seconds))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_c(ts))
    days = ((micros - F.pmod(micros, F.lit(DAY * 1_000_000))) / F.lit(DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def ceil_bucket(ts, seconds: int) -> Column:
    """Smallest bucket boundary at or after ``ts``."""
    m = F.unix_micros(_c(ts))
    step = F.lit(int(seconds) * 1_000_000)
    rem = F.pmod(m, step)
    return F.timestamp_micros(F.when(rem == 0, m).otherwise(m - rem + step))


def duration_ms(start_ns="start_ns", end_ns="end_ns") -> Column:
    """Span duration in milliseconds from epoch nanoseconds."""
    return (_c(end_ns) - _c(start_ns)) / F.lit(1e6)
