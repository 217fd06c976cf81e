"""Serialization of flows to and from JSON messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    map_keys,
    posexplode,
    to_json,
    try_element_at,
    when,
    zip_with,
)

from flowlantern.catalog import CATALOG, Catalog, get_feature_columns
from flowlantern.functions.features import (
    IS_NULL,
    any_feature,
    feature_array,
    build_feature_lookup,
    string_array,
)
from flowlantern.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    is_blank,
    parse_numbers,
    parse_raw_values,
)
from flowlantern.schema import quoted, require_columns

KEY_STATES = ("absent", "null", "mistyped", "numeric")


def encode_flows(
    flows: DataFrame, *headers: Column | str, catalog: Catalog = CATALOG
) -> DataFrame:
    """Encode each flow as a message with the given header columns and a JSON ``payload`` of only its features.

    This keeps labels, targets and file names from leaking into the serving path. Null features are omitted.
    """
    require_columns(flows.columns, get_feature_columns(catalog))
    fields = ", ".join(
        f"CAST({quoted(feature.column)} AS double) AS {quoted(feature.name)}"
        for feature in catalog
    )
    return flows.select(*headers, to_json(expr(f"struct({fields})")).alias("payload"))


def decode_flows(messages: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Parse each payload into one column per feature, null if missing or non-numeric. No message is dropped.

    ``is_object`` is true if the payload is a single, complete JSON object. ``is_corrupt`` flags all other
    non-blank payloads, as well as objects with a feature of the wrong type.
    """
    decoded = parse_numbers("payload", {feature.name: "double" for feature in catalog})
    is_object = col("_decoded").isNotNull()
    is_corrupt = when(
        is_object, col("_decoded")[CORRUPT_RECORD_COLUMN].isNotNull()
    ).otherwise(~is_blank("payload"))
    return (
        messages.withColumn("_decoded", decoded)
        .withColumns({"is_object": is_object, "is_corrupt": is_corrupt})
        .selectExpr(
            "*",
            *(
                f"_decoded.{quoted(feature.name)} AS {quoted(feature.column)}"
                for feature in catalog
            ),
        )
        .drop("_decoded")
    )


def feature_coverage(messages: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """For each feature, count the complete JSON object payloads in each of the ``KEY_STATES``.

    Only payloads with a feature that decodes to null are reparsed to find the cause. Messages are
    pre-aggregated by their array of states before it is exploded into one row per feature.
    """
    features = get_feature_columns(catalog)

    def get_key_state(name: Column, value: Column) -> Column:
        return (
            when(value.isNotNull(), "numeric")
            .when(try_element_at("raw", name).isNotNull(), "mistyped")
            .when(array_contains(map_keys("raw"), name), "null")
            .otherwise("absent")
        )

    states = zip_with(
        string_array([feature.name for feature in catalog]),
        feature_array(features),
        get_key_state,
    )
    all_numeric = array_repeat(lit("numeric"), len(features))
    counts_df = (
        decode_flows(messages, catalog)
        .filter("is_object")
        .withColumn(
            "raw", when(any_feature(IS_NULL, features), parse_raw_values("payload"))
        )
        .groupBy(when(col("raw").isNotNull(), states).alias("states"))
        .count()
        .select(
            "count",
            posexplode(coalesce("states", all_numeric)).alias("feature_index", "state"),
        )
        .groupBy("feature_index")
        .agg(
            *(
                F.sum(when(col("state") == name, col("count"))).alias(
                    f"{name}_messages"
                )
                for name in KEY_STATES
            )
        )
    )
    feature_lookup_df = build_feature_lookup(messages.sparkSession, features)
    return (
        feature_lookup_df.join(counts_df, "feature_index", "left")
        .drop("feature_index")
        .fillna(0)
    )
