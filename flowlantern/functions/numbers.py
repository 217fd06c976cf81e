"""Numeric parsing and integer range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, rint, when

_DECIMAL_OR_INFINITY = r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+)) *+\z"
# Extra formats that Spark's cast accepts: Java's "1f", "1d" and "0x1p3", and control characters as padding.
_JAVA_ONLY_NUMBER_PATTERN = r"[fFdDxX\x00-\x1f](?<=[\d.].|[\x00-\x1f])"


def parse_number(cell: Column) -> Column:
    """Parse a CSV cell as a double, returning null unless it is a decimal number or infinity."""
    return when(cell.rlike(_DECIMAL_OR_INFINITY), cell.cast("double"))


def cast_number(cell: Column) -> Column:
    """Parse a cell at a quarter of the cost of ``parse_number``. Its line must pass ``is_safe_to_cast``."""
    return nanvl(cell.try_cast("double"), lit(None))


def is_safe_to_cast(line: Column) -> Column:
    """Check that a line contains no values that a cast would wrongly accept as numbers."""
    return ~line.rlike(_JAVA_ONLY_NUMBER_PATTERN)


def fits_integer(value: Column, bits: int = 64) -> Column:
    """Check whether a double is within the range of a signed integer. False for NaN and infinities."""
    limit = float(2 ** (bits - 1))
    return (value >= -limit) & (value < limit)


def is_whole(value: Column) -> Column:
    """Check whether a double is a whole number within the signed 64-bit range."""
    return (value == rint(value)) & fits_integer(value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is not finite or overflows a long."""
    return when(fits_integer(value), value.try_cast("long"))
