"""Strict parsing of numeric fields from JSON payloads.

``from_json`` is more lenient than the message format in two ways: it ignores trailing content after the first
object, and it accepts extra infinity literals. Nearly all payloads are unaffected by either and take a fast
path that parses them once. Only the rest are fully validated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from flowlantern.functions.features import string_literal
from flowlantern.schema import to_ddl, quoted

CORRUPT_RECORD_COLUMN = "_mistyped"
# Spark parses these as infinity. Replacing them with "inf" makes them non-numeric, as the message format requires.
_NONSTANDARD_INFINITY_LITERALS = ("INF", "+Infinity")
_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')"


def parse_numbers(payload_col: str, field_types: Mapping[str, str]) -> Column:
    """Parse top-level numeric fields into a struct, or null unless the payload is exactly one JSON object.

    A field is null if its key is missing or its value has the wrong type. A type mismatch also sets the struct's
    ``CORRUPT_RECORD_COLUMN`` field. ``NaN``, ``Infinity`` and ``-Infinity`` parse as doubles, quoted or not.

    The result is a single-row generator, which stops Catalyst from inlining the parse into every downstream
    filter and field access.
    """
    json_expr = quoted(payload_col)
    schema = string_literal(to_ddl({**field_types, CORRUPT_RECORD_COLUMN: "string"}))
    no_nonstandard_inf = " AND ".join(
        f"NOT contains({json_expr}, '{literal}')"
        for literal in _NONSTANDARD_INFINITY_LITERALS
    )
    ends_at_first_brace = f"octet_length(substring_index({json_expr}, '}}', 1)) = octet_length({json_expr}) - 1"
    sanitized_expr = reduce(
        lambda acc, literal: f"replace({acc}, '{literal}', 'inf')",
        _NONSTANDARD_INFINITY_LITERALS,
        json_expr,
    )
    return expr(
        f"""explode(transform(array(from_json({json_expr}, {schema}, {_OPTIONS})), quick -> CASE
            WHEN quick.{CORRUPT_RECORD_COLUMN} IS NULL AND {no_nonstandard_inf} AND {ends_at_first_brace} THEN quick
            WHEN {_is_single_json_object(sanitized_expr)} THEN from_json({sanitized_expr}, {schema}, {_OPTIONS})
        END))"""
    )


def _is_single_json_object(json_expr: str) -> str:
    """Build a SQL predicate that checks whether ``json_expr`` contains exactly one JSON object.

    The text is wrapped in an array followed by a sentinel, which is second only if the text is one complete value.
    """
    array_expr = (
        f"""concat('[', {json_expr}, ',{{"marker":', hash({json_expr}), '}}]')"""
    )
    second_element = (
        f"get(from_json({array_expr}, 'array<struct<marker: string>>', {_OPTIONS}), 1)"
    )
    return rf"({json_expr} RLIKE r'\A\s*\{{' AND {second_element}.marker = string(hash({json_expr})))"


def parse_raw_values(payload_col: str) -> Column:
    """Parse a JSON object into a map of top-level keys to string values, preserving nulls."""
    return expr(f"from_json({quoted(payload_col)}, 'map<string, string>', {_OPTIONS})")


def is_blank(payload_col: str) -> Column:
    """Check whether a payload is null, empty or only whitespace."""
    return coalesce(col(payload_col).rlike(r"(?U)\A\s*+\z"), lit(True))
