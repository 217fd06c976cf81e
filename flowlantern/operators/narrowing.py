"""Inference of the narrowest storage type for each feature in each flow file."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, greatest, lit, when

from flowlantern.catalog import FEATURES
from flowlantern.functions.features import (
    IS_INFINITE,
    NULL_UNLESS_FINITE,
    apply_rule,
    unpivot_features,
)
from flowlantern.functions.numbers import fits_integer, is_whole

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT32_MAX = float(np.finfo(np.float32).max)


def compute_value_ranges(
    flows: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the finite min and max per ``key`` and feature, with flags for integral, null and infinite values."""
    value = col("value")
    finite_value = apply_rule(NULL_UNLESS_FINITE, "value")
    return (
        unpivot_features(flows, features, keep=[key])
        .groupBy(key, "feature_index")
        .agg(
            (F.min(finite_value) + 0.0).alias("min_value"),
            (F.max(finite_value) + 0.0).alias("max_value"),
            bool_and(value.isNull() | is_whole(value)).alias("whole_or_null"),
            bool_or(value.isNull()).alias("has_null"),
            bool_or(apply_rule(IS_INFINITE, "value")).alias("has_infinity"),
        )
    )


def portable_type() -> Column:
    """Choose a type for a ``compute_value_ranges`` row that also works for readers without nullable integers."""
    return _smallest_type(col("whole_or_null") & ~col("has_null"), ~col("has_infinity"))


def parquet_type() -> Column:
    """Choose a Parquet type for a ``compute_value_ranges`` row, allowing nullable integers and infinite floats."""
    return _smallest_type(col("whole_or_null"), lit(True))


def _smallest_type(allow_integer: Column, allow_float: Column) -> Column:
    """Choose the first allowed type whose range covers the finite values. A float may lose precision."""
    min_value = coalesce("min_value", lit(0.0))
    max_value = coalesce("max_value", lit(0.0))
    integer_types = [
        when(
            allow_integer
            & fits_integer(min_value, bits)
            & fits_integer(max_value, bits),
            type_name,
        )
        for type_name, bits in INTEGER_BITS.items()
    ]
    float_type = when(
        allow_float & (greatest(-min_value, max_value) <= FLOAT32_MAX), "float"
    ).otherwise("double")
    return coalesce(*integer_types, float_type).alias("storage_type")
