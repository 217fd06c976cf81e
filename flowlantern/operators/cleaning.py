"""Cleaning of raw captures.

Within each capture, cleaning drops unused columns, normalizes the benign label, filters out malformed lines
and lines with missing or infinite values, and deduplicates the rest, keeping the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnan,
    lit,
    map_from_entries,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from flowlantern.functions.features import evaluate_once
from flowlantern.functions.hashing import fingerprint
from flowlantern.functions.labels import normalize_label
from flowlantern.functions.numbers import parse_number
from flowlantern.operators.captures import (
    Captures,
    cell,
    parse_feature_values,
    split_lines,
)
from flowlantern.operators.joins import join_lookup
from flowlantern.workspace import checkpoint_dataframe

VALUE_COLUMNS = ("features", "label", "extras")
# Each chunk of a capture spans 2**19 line ids, which is at most about 200 MB of text.
_CHUNK_BITS = 19


def validate_lines(captures: Captures, lines: DataFrame | None = None) -> DataFrame:
    """Parse ``lines`` (default: all) into ``VALUE_COLUMNS``, or set ``defect`` to malformed, missing or infinite."""
    parsed_df = split_lines(
        captures, "feature_at", "label_at", "extra_fields", lines=lines
    ).select(
        "line_id",
        "capture_id",
        "well_formed",
        evaluate_once(parse_feature_values(missing=float("nan"))).alias("features"),
        normalize_label(cell("label_at")).alias("label"),
        transform(
            "extra_fields",
            lambda field: struct(
                field["name"].alias("name"), cell(field["at"]).alias("text")
            ),
        ).alias("extras"),
    )
    # NaN sorts above every number, so the array's max and min are enough to detect missing and infinite values.
    max_value = array_max("features")
    min_value = array_min("features")
    defect = (
        when(~col("well_formed"), "malformed")
        .when(
            isnan(max_value) | (col("label") == "") | array_contains("extras.text", ""),
            "missing",
        )
        .when(greatest(max_value, -min_value) == float("inf"), "infinite")
    )
    is_valid = col("defect").isNull()
    return parsed_df.withColumn("defect", defect).select(
        "line_id",
        "capture_id",
        "defect",
        *(when(is_valid, col(name)).alias(name) for name in VALUE_COLUMNS),
    )


def group_lines(captures: Captures) -> DataFrame:
    """Group each capture's lines by defect and values, returning the lowest line id and line count per group.

    Lines are compared by fingerprint to avoid shuffling values. Feeds both ``clean_flows`` and ``cleaning_funnel``.
    """
    return (
        validate_lines(captures)
        .groupBy("capture_id", "defect", fingerprint(*VALUE_COLUMNS).alias("values"))
        .agg(F.min("line_id").alias("line_id"), count("*").alias("lines"))
        .drop("values")
    )


def select_valid_flows(validated_df: DataFrame) -> DataFrame:
    """Return the validated lines that have no defect. Columns outside the catalog are kept in the ``extras`` map."""
    return validated_df.filter(col("defect").isNull()).select(
        "line_id",
        "capture_id",
        "features",
        "label",
        map_from_entries("extras").alias("extras"),
    )


def clean_flows(captures: Captures, groups: DataFrame | None = None) -> DataFrame:
    """Return the valid, deduplicated flows. Pass ``groups`` to reuse the result of ``group_lines``.

    The raw text is shuffled once, co-locating each chunk of a capture with the ids of the lines to keep. This
    avoids skew from duplicates and leaves the flows partitioned for writing a few files per capture.
    """
    groups = group_lines(captures) if groups is None else groups
    first_ids_df = groups.filter(col("defect").isNull()).select(
        "capture_id", "line_id", lit(True).alias("is_first")
    )
    deduplicated_df = (
        captures.lines.unionByName(first_ids_df, allowMissingColumns=True)
        .withColumn("stretch", shiftright("line_id", _CHUNK_BITS))
        .repartition("capture_id", "stretch")
        .groupBy("capture_id", "stretch", "line_id")
        .agg(
            F.max("line_text").alias("line_text"), bool_or("is_first").alias("is_first")
        )
        .filter("is_first")
    )
    return select_valid_flows(validate_lines(captures, deduplicated_df))


def cleaning_funnel(captures: Captures, groups: DataFrame | None = None) -> DataFrame:
    """Count each capture's rows and columns after every cleaning step. Pass ``groups`` if already computed."""
    groups = group_lines(captures) if groups is None else groups
    defect = col("defect")
    line_count = col("lines")
    line_counts_df = groups.groupBy("capture_id").agg(
        F.sum(line_count).alias("raw_lines"),
        F.sum(when(~defect.eqNullSafe("malformed"), line_count)).alias(
            "well_formed_lines"
        ),
        F.sum(when(defect.isNull(), line_count)).alias("complete_lines"),
        count_if(defect.isNull()).alias("kept_lines"),
    )
    column_counts_df = captures.layout_lookup.rows.select(
        "capture_id",
        col("width").alias("raw_columns"),
        size(array_remove("fields.role", "unused")).alias("kept_columns"),
    )
    funnel_df = column_counts_df.join(line_counts_df, "capture_id", "left").fillna(0)
    return funnel_df.withColumn(
        "duplicate_lines", col("complete_lines") - col("kept_lines")
    )


def rejected_lines(captures: Captures) -> DataFrame:
    """Return each rejected line with its reason and the invalid column or the id of the line it duplicates.

    Lines are compared by fingerprint, and only the few rejected ones are split a second time.
    """
    validated_df = checkpoint_dataframe(
        validate_lines(captures).select(
            "line_id",
            "capture_id",
            "defect",
            fingerprint(*VALUE_COLUMNS).alias("values"),
        )
    )
    duplicate_groups_df = (
        validated_df.filter(col("defect").isNull())
        .groupBy("capture_id", "values")
        .agg(F.min("line_id").alias("kept_line_id"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    is_duplicate = col("defect").isNull() & (col("line_id") > col("kept_line_id"))
    rejected_df = (
        join_lookup(
            validated_df,
            duplicate_groups_df,
            ["capture_id", "values"],
            spread_by="line_id",
            how="left",
        )
        .filter(col("defect").isNotNull() | is_duplicate)
        .select(
            "line_id",
            "capture_id",
            coalesce("defect", lit("duplicate")).alias("reason"),
            when(is_duplicate, col("kept_line_id")).alias("kept_line_id"),
        )
    )
    rejected_text_df = join_lookup(
        captures.lines, rejected_df, ["capture_id", "line_id"], spread_by="line_id"
    )
    bad_column = get(F.filter("fields", _cell_has_defect), 0)["name"].alias(
        "bad_column"
    )
    return split_lines(captures, "fields", lines=rejected_text_df).select(
        "line_id", "capture_id", "reason", bad_column, "kept_line_id", "line_text"
    )


def _cell_has_defect(field: Column) -> Column:
    """Check whether the cell for a header field has the defect that its line was rejected for."""
    text = cell(field["at"])
    is_feature = field["role"] == "feature"
    number = parse_number(text)
    is_missing = when(is_feature, number.isNull()).otherwise(
        (field["role"] != "unused") & (text == "")
    )
    is_infinite = is_feature & (F.abs(number) == float("inf"))
    return when(col("reason") == "missing", is_missing).when(
        col("reason") == "infinite", is_infinite
    )
