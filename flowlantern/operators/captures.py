"""Parse raw captures: CSV files of flows whose headers differ in column spelling, order and count.

Each header is parsed into a *layout* that maps features to column indices. Every line is joined to its capture's
layout, so a single query plan reads all captures regardless of how many distinct headers there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from flowlantern.catalog import CATALOG, Catalog, get_feature_columns
from flowlantern.functions.features import evaluate_once, string_array, string_list
from flowlantern.functions.numbers import (
    cast_number,
    is_safe_to_cast,
    is_whole,
    parse_number,
)
from flowlantern.operators.joins import Lookup

LABEL_FIELD = "Label"
# Destination port fields, excluded because a model would overfit to them.
PORT_FIELDS = ("Destination Port", "Dst Port")


@dataclass(frozen=True)
class Captures:
    """A set of capture files and their lines.

    ``files`` has capture_id, file_path, delivered_at and header_line. ``lines`` has capture_id, line_text
    and a line_id that increases in file order. Lines whose capture is not in ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame
    catalog: Catalog = CATALOG

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns, in model order."""
        return get_feature_columns(self.catalog)

    @cached_property
    def layout_lookup(self) -> Lookup:
        """A lookup over the result of ``parse_layouts``, built once and reused across steps."""
        return Lookup(parse_layouts(self))


def source_file(path_col: str = "file_path") -> Column:
    """Return the capture's file name without the ``.csv`` extension."""
    return regexp_replace(substring_index(path_col, "/", -1), r"\.csv\z", "").alias(
        "source_file"
    )


def resolve_header(header_col: str, catalog: Catalog) -> Column:
    """Split a header line into field names, stripping byte order marks and padding and resolving aliases."""
    renames = ", ".join(
        string_list([alias, feature.name])
        for feature in catalog
        for alias in feature.aliases
    )
    fields = (
        f"split(regexp_replace({header_col}, '(?<=^|,)\N{BYTE ORDER MARK}', ''), ',')"
    )
    return expr(
        f"transform({fields}, field -> coalesce(try_element_at(map({renames}), trim(field)), trim(field)))"
    )


def parse_layouts(captures: Captures) -> DataFrame:
    """Parse each file's header and add its layout columns.

    ``fields`` holds each header field's index (``at``), ``name`` and ``role`` (feature, label, extra or
    unused). ``feature_at`` and ``label_at`` hold zero-based indices, or -1 for fields missing from the header.
    """
    feature_names = string_list([feature.name for feature in captures.catalog])
    role_sql = f"""CASE
        WHEN name IN ({string_list(PORT_FIELDS)}) OR array_position(names, name) <= at THEN 'unused'
        WHEN name IN ({feature_names}) THEN 'feature'
        WHEN name = '{LABEL_FIELD}' THEN 'label'
        ELSE 'extra' END"""
    layout_cols = {
        "source_file": source_file(),
        "width": size("names"),
        "fields": expr(
            f"transform(names, (name, at) -> named_struct('at', at, 'name', name, 'role', {role_sql}))"
        ),
        "feature_at": expr(
            f"transform(array({feature_names}), name -> int(array_position(names, name) - 1))"
        ),
        "label_at": expr(f"int(array_position(names, '{LABEL_FIELD}') - 1)"),
    }
    return (
        captures.files.withColumn(
            "names", evaluate_once(resolve_header("header_line", captures.catalog))
        )
        .withColumns(layout_cols)
        .withColumn(
            "extra_fields", expr("filter(fields, field -> field.role = 'extra')")
        )
        .drop("names")
    )


def split_lines(
    captures: Captures, *layout_cols: str, lines: DataFrame | None = None
) -> DataFrame:
    """Split ``lines`` (default: all lines) into ``cells``, adding ``well_formed`` and the requested layout columns."""
    lines = captures.lines if lines is None else lines
    joined_df = captures.layout_lookup.attach_to(
        lines, ["capture_id"], spread_by="line_id"
    )
    # Count commas so that filtering on well_formed does not split the line a second time.
    comma_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(","))
    )
    return joined_df.select(*lines.columns, "width", *layout_cols).withColumns(
        {
            "cells": split("line_text", ","),
            "well_formed": col("width").eqNullSafe(comma_count + 1),
        }
    )


def cell(index: Column | str) -> Column:
    """Return the cell at ``index`` in a split line, or null if the index is -1."""
    return get("cells", index)


def parse_feature_values(missing: float | None = None) -> Column:
    """Parse a well-formed line's features, using null for absent columns and ``missing`` for non-numeric cells."""

    def parse_cells(parser: Callable[[Column], Column]) -> Column:
        return transform(
            "feature_at",
            lambda i: when(i >= 0, coalesce(parser(cell(i)), lit(missing))),
        )

    can_cast = is_safe_to_cast(col("line_text"))
    return when(
        col("well_formed"),
        when(can_cast, parse_cells(cast_number)).otherwise(parse_cells(parse_number)),
    )


def parse_raw_flows(captures: Captures) -> DataFrame:
    """Parse all well-formed lines into one typed DataFrame, aligned by column name, without further cleaning."""
    return (
        split_lines(captures, "source_file", "feature_at", "label_at")
        .filter("well_formed")
        .select(
            "line_id",
            "capture_id",
            "source_file",
            parse_feature_values().alias("features"),
            nullif(cell("label_at"), lit("")).alias("label"),
        )
    )


def absent_features(captures: Captures) -> DataFrame:
    """Report each capture's missing feature columns, whether it has a label column, and its line count."""
    missing_features = F.filter(
        string_array(captures.features), lambda _, index: get("feature_at", index) < 0
    )
    line_counts_df = captures.lines.groupBy("capture_id").count()
    return (
        parse_layouts(captures)
        .join(line_counts_df, "capture_id", "left")
        .select(
            "capture_id",
            size(missing_features).alias("absent_count"),
            array_join(missing_features, ",").alias("absent_features"),
            (col("label_at") >= 0).alias("has_label"),
            coalesce("count", lit(0)).alias("line_count"),
        )
    )


def describe_fields(captures: Captures) -> DataFrame:
    """Profile each capture's fields: name, role, inferred type, and counts of missing and infinite values."""
    number = col("number")
    counts_df = (
        split_lines(captures)
        .filter("well_formed")
        .select("capture_id", posexplode("cells").alias("at", "cell"))
        .withColumn("number", parse_number(col("cell")))
        .groupBy("capture_id", "at")
        .agg(
            count_if(col("cell") == "").alias("empty"),
            count_if(number.isNull()).alias("not_numbers"),
            count(number).alias("numbers"),
            count_if(is_whole(number)).alias("whole"),
            count_if(F.abs(number) == float("inf")).alias("infinite"),
        )
    )
    is_feature = col("role") == "feature"
    is_text = col("role").isin("label", "extra")
    numeric_type = when(col("whole") == col("numbers"), "bigint").otherwise("double")
    return (
        parse_layouts(captures)
        .select("capture_id", inline("fields"))
        .join(counts_df, ["capture_id", "at"], "left")
        .fillna(0)
        .select(
            "capture_id",
            col("at").alias("column_no"),
            col("name").alias("resolved_name"),
            col("role").alias("column_role"),
            when(is_text, "string")
            .when(is_feature & (col("numbers") > 0), numeric_type)
            .alias("value_type"),
            when(is_text, col("empty"))
            .when(is_feature, col("not_numbers"))
            .alias("missing_cells"),
            when(is_text, 0).when(is_feature, col("infinite")).alias("infinite_cells"),
        )
    )
