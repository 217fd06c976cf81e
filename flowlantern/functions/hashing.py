"""Repeatable randomness and row fingerprints.

Every draw is a hash of a purpose, a seed and a row's id. It therefore survives task retries and changes
of file layout, and draws made for different purposes are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

SEED = 42


def digest(purpose: str, key: str, seed: int = SEED) -> Column:
    """MD5 of ``purpose:seed:key`` in hex, which any other tool can reproduce."""
    return md5(concat(lit(f"{purpose}:{seed}:"), col(key).cast("string")))


def hash_to_percentile(purpose: str, key: str, seed: int = SEED) -> Column:
    """A number from 0 to 99 taken from the first eight digits of ``digest``."""
    return conv(substring(digest(purpose, key, seed), 1, 8), 16, 10).cast("long") % 100


def hash_to_long(purpose: str, key: str, seed: int = SEED) -> Column:
    """A uniform 64-bit number. Different 64-bit keys never draw the same one."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


def hash_to_unit_interval(purpose: str, key: str, seed: int = SEED) -> Column:
    """A uniform double from 0 up to 1."""
    return shiftrightunsigned(hash_to_long(purpose, key, seed), 11) / float(2**53)


def fingerprint(*values: Column | str) -> Column:
    """128 bits that stand in for ``values`` in a shuffle. Nulls are skipped, so encode those that matter.

    Among 10^12 different rows, the chance that any two share a fingerprint is about 10^-15.
    """
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit("low"), *values).alias("low")
    )
