"""Epoch-aligned, half-open time buckets. They do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def bucket_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, which is negative before 1970."""
    micros = unix_micros(timestamp)
    width = lit(seconds * MICROS)
    return call_function("div", micros - pmod(micros, width), width)


def start_of_bucket(bucket_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return timestamp_seconds(bucket_index * seconds)


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its bucket."""
    return start_of_bucket(bucket_number(timestamp, seconds), seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
