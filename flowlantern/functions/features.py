"""Expressions that operate on all feature columns of a flow.

Each rule is a SQL template with ``{0}`` as the placeholder for a value. Spark parses an expression over 76
columns in a single call, whereas building it from ``Column`` objects takes thousands of calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, get, posexplode, transform

from flowlantern.catalog import FEATURES
from flowlantern.schema import quoted

IDENTITY = "{0}"
AS_DOUBLE = "CAST({0} AS double)"
IS_NULL = "({0} IS NULL)"
IS_MISSING = "isnan(coalesce({0}, double('nan')))"
IS_INFINITE = "(abs({0}) <=> double('inf'))"
ZERO_IF_MISSING = "nanvl(coalesce({0}, 0d), 0d)"
NULL_UNLESS_FINITE = "if(abs({0}) < double('inf'), {0}, NULL)"
# Normalize null to NaN and -0 to 0, so that each pair is bitwise equal.
NORMALIZE_FOR_COMPARISON = "coalesce({0} + 0d, double('nan'))"


def apply_rule(template: str, column: str) -> Column:
    """Apply a SQL template to one column."""
    return expr(template.format(quoted(column)))


def _build_feature_exprs(template: str, features: Sequence[str]) -> list[str]:
    return [template.format(quoted(feature)) for feature in features]


def feature_array(
    features: Sequence[str] = FEATURES, template: str = IDENTITY
) -> Column:
    """Build an array of the features with ``template`` applied to each."""
    return expr(f"array({', '.join(_build_feature_exprs(template, features))})")


def any_feature(predicate: str, features: Sequence[str] = FEATURES) -> Column:
    """Check whether any feature satisfies the ``predicate`` template."""
    return count_features(predicate, features) > 0


def count_features(predicate: str, features: Sequence[str] = FEATURES) -> Column:
    """Count the features that satisfy the ``predicate`` template."""
    return expr(_balanced_sum(_build_feature_exprs(f"int({predicate})", features)))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, because planning time grows quickly with expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def map_features(
    df: DataFrame, template: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Apply ``template`` to each feature column, leaving the other columns unchanged."""
    return df.selectExpr(
        *(
            f"{(template if name in features else IDENTITY).format(quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def pack_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the feature columns with a ``features`` array at the position of the first feature."""
    array_expr = f"array({', '.join(map(quoted, features))}) AS features"
    retained_cols = [name for name in df.columns if name not in features[1:]]
    return df.selectExpr(
        *(array_expr if name == features[0] else quoted(name) for name in retained_cols)
    )


def unpack_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Expand the ``features`` array into named columns at the same position."""
    quoted_cols = [quoted(name) for name in df.columns]
    position = df.columns.index("features")
    feature_exprs = [
        f"features[{index}] AS {quoted(feature)}"
        for index, feature in enumerate(features)
    ]
    return df.selectExpr(
        *quoted_cols[:position], *feature_exprs, *quoted_cols[position + 1 :]
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator that acts as an optimization barrier.

    This stops Catalyst from inlining the expression into downstream filters and field accesses, and from fusing
    its large generated code with that of later operators, which can then be compiled separately.
    """
    return explode(transform(array(value), lambda x: x))


def unpivot_features(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per flow and feature, with the ``keep`` columns, ``feature_index`` and ``value``."""
    packed_df = df.select(
        *keep, evaluate_once(feature_array(features)).alias("features")
    )
    return packed_df.select(
        *keep, posexplode("features").alias("feature_index", "value")
    )


def build_feature_lookup(
    spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build a lookup table with each feature's ``feature_index`` and ``column_name``."""
    index_df = spark.range(0, len(features), 1, 1).select(
        col("id").cast("int").alias("feature_index")
    )
    return index_df.select("feature_index", feature_name("feature_index", features))


def double_literal(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_list(values: Sequence[str]) -> str:
    """Format strings as comma-separated SQL literals."""
    return ", ".join(map(string_literal, values))


def string_array(values: Sequence[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"array({string_list(values)})").cast("array<string>")


def feature_name(index_col: str, features: Sequence[str] = FEATURES) -> Column:
    """Look up a feature's ``column_name`` by the zero-based index in ``index_col``."""
    return get(string_array(features), index_col).alias("column_name")
