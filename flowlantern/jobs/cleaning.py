"""Jobs that clean raw captures and write the resulting flows to a store."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from flowlantern.catalog import CATALOG, Catalog, get_feature_columns
from flowlantern.concurrency import side_by_side
from flowlantern.functions.features import unpack_features
from flowlantern.operators.captures import Captures, source_file
from flowlantern.operators.cleaning import (
    clean_flows,
    cleaning_funnel,
    group_lines,
    rejected_lines,
)
from flowlantern.operators.joins import join_lookup
from flowlantern.operators.relational import top_n_per_key
from flowlantern.sources.csv_captures import read_captures
from flowlantern.sources.flow_files import OUTPUT, build_output_name, read_flow_files
from flowlantern.sources.narrowed_files import write_narrowed_outputs
from flowlantern.sources.stores import read_or_empty, replace_partitions
from flowlantern.workspace import checkpoint_dataframe, materialize_to_parquet

_DELIVERY = {
    "source_file": "string",
    "delivered_at": "timestamp",
    "capture_id": "bigint",
}


@dataclass(frozen=True)
class CleanStore:
    """Parquet store of cleaned flows, with one output per capture and optional numeric downcasting.

    A capture with no valid lines is written as a placeholder row with a null ``line_id``, so that it still
    overwrites the previous output. ``read`` filters these rows out.
    """

    path: str
    catalog: Catalog = CATALOG
    narrow: bool = False

    def write(self, captures: Captures, groups: DataFrame, output: Column) -> None:
        """Clean ``captures`` using their line ``groups`` and overwrite the partitions named by ``output``."""
        metadata_df = captures.files.select(
            "capture_id", source_file(), "delivered_at"
        ).select("*", output)
        empty_df = metadata_df.join(
            groups.filter(col("defect").isNull()).select("capture_id").distinct(),
            "capture_id",
            "anti",
        )
        flows_df = join_lookup(
            clean_flows(captures, groups),
            metadata_df,
            ["capture_id"],
            spread_by="line_id",
        )
        features = get_feature_columns(self.catalog)
        output_df = unpack_features(
            flows_df.unionByName(empty_df, allowMissingColumns=True), features
        )
        if self.narrow:
            write_narrowed_outputs(
                materialize_to_parquet(output_df), self.path, features, key="line_id"
            )
        else:
            replace_partitions(output_df, self.path, OUTPUT)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all cleaned flows, with the feature columns as doubles."""
        features = get_feature_columns(self.catalog)
        schema = {
            "capture_id": "bigint",
            "line_id": "bigint",
            "source_file": "string",
            **dict.fromkeys(features, "double"),
            "label": "string",
            "extras": "map<string, string>",
        }
        df = (
            read_flow_files(spark, self.path, features)
            if self.narrow
            else read_or_empty(spark, self.path, schema)
        )
        return df.filter(col("line_id").isNotNull()).selectExpr(*schema)


def clean_into_store(captures: Captures, store: CleanStore) -> DataFrame:
    """Clean each capture into its own output and return its remaining row count after each cleaning step."""
    groups = materialize_to_parquet(group_lines(captures))
    _, funnel_df = side_by_side(
        groups.sparkSession,
        lambda: store.write(
            captures, groups, build_output_name("source_file", identity="capture_id")
        ),
        lambda: materialize_to_parquet(
            cleaning_funnel(captures, groups), f"{store.path}/_reports/funnel"
        ),
    )
    return funnel_df


def clean_folder(
    spark: SparkSession,
    csv_folder: str,
    store: CleanStore,
    quarantine: str | None = None,
) -> DataFrame:
    """Run ``clean_into_store`` on a CSV directory tree, writing rejected lines to ``quarantine`` if given."""
    captures = read_captures(spark, csv_folder, catalog=store.catalog)
    if quarantine:
        materialize_to_parquet(rejected_lines(captures), quarantine)
    return clean_into_store(captures, store)


def get_current_deliveries(spark: SparkSession, store: CleanStore) -> DataFrame:
    """Return the latest delivery for each source file in a store written by ``upsert_deliveries``."""
    return _get_latest_per_file(
        read_or_empty(spark, _delivery_log_path(store), _DELIVERY)
    )


def upsert_deliveries(captures: Captures, store: CleanStore) -> None:
    """Upsert captures by file name, with a later delivery fully replacing an earlier one.

    Only captures newer than the stored delivery of the same file are cleaned. They are appended to the delivery
    log after their flows are written, so a failed run is safe to retry.
    """
    current_df = get_current_deliveries(captures.files.sparkSession, store)
    incoming_df = captures.files.select(source_file(), "delivered_at", "capture_id")
    combined_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        current_df.withColumn("is_new", lit(False))
    )
    new_df = checkpoint_dataframe(
        _get_latest_per_file(combined_df, "is_new").filter("is_new").drop("is_new")
    )
    if new_df.isEmpty():
        return
    new_captures = replace(
        captures,
        files=checkpoint_dataframe(captures.files.join(new_df, "capture_id", "semi")),
    )
    store.write(
        new_captures,
        materialize_to_parquet(group_lines(new_captures)),
        build_output_name("source_file"),
    )
    new_df.write.mode("append").parquet(_delivery_log_path(store))


def _delivery_log_path(store: CleanStore) -> str:
    return f"{store.path}/_reports/deliveries"


def _get_latest_per_file(deliveries: DataFrame, *tiebreakers: str) -> DataFrame:
    return top_n_per_key(
        deliveries,
        ["source_file"],
        [desc("delivered_at"), desc("capture_id"), *tiebreakers],
    )
