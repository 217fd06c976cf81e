"""Incremental cleaning of captures that are still being written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_values

from flowlantern.catalog import CATALOG, Catalog
from flowlantern.functions.features import unpack_features
from flowlantern.functions.hashing import fingerprint
from flowlantern.operators.captures import Captures
from flowlantern.operators.cleaning import validate_lines, select_valid_flows
from flowlantern.operators.joins import Lookup
from flowlantern.operators.relational import top_n_per_key
from flowlantern.schema import get_column_types
from flowlantern.sources.stores import KeyedTable, no_rows
from flowlantern.streaming.job import StreamJob, checkpointed_writer
from flowlantern.workspace import materialize_to_parquet


def clean_continuously(
    lines: DataFrame,
    read_files: Callable[[], DataFrame],
    output: str,
    catalog: Catalog = CATALOG,
) -> StreamJob:
    """Clean a stream of capture lines into ``flows``, which is always deduplicated within each capture.

    ``read_files`` returns the captures with their headers and is called for every micro-batch. Lines of an unlisted
    capture are buffered in ``waiting`` until a later micro-batch or restart finds their header. The output table
    serves as the deduplication state: new lines are compared only with fingerprints from the same capture.
    """
    spark = lines.sparkSession
    capture_id = col("capture_id")
    types = {
        "line_id": "bigint",
        "capture_id": "bigint",
        **{feature.column: "double" for feature in catalog},
        "label": "string",
        "extras": "map<string, string>",
        "identity": "struct<high: bigint, low: bigint>",
    }
    flows = KeyedTable(f"{output}/flows", types, ["identity"], capture_id)
    pending = KeyedTable(
        f"{output}/waiting",
        get_column_types(lines),
        ["capture_id", "line_id"],
        capture_id,
    )

    def clean_and_merge(captures: Captures) -> None:
        dedup_key = fingerprint("capture_id", "features", "label", map_values("extras"))
        valid_flows = select_valid_flows(validate_lines(captures)).withColumn(
            "identity", dedup_key
        )
        unique_flows = unpack_features(
            top_n_per_key(valid_flows, ["identity"], ["line_id"]), captures.features
        )
        flows.keep_first(
            materialize_to_parquet(unique_flows, f"{output}/delivery", spark),
            ["line_id"],
        )

    def process_pending_lines(captures: Captures) -> None:
        pending.recover(spark)
        if ready_partitions := pending.parts_of(
            pending.read(spark)
            .select(capture_id)
            .distinct()
            .join(captures.files, "capture_id")
        ):
            clean_and_merge(
                replace(captures, lines=pending.read(spark, ready_partitions))
            )
            pending.replace(no_rows(spark, pending.types), may_empty=ready_partitions)

    def process_batch(batch: DataFrame, _: int) -> None:
        file_lookup = Lookup(read_files())
        captures = Captures(file_lookup.rows, batch, catalog)
        process_pending_lines(captures)
        pending.append(
            file_lookup.attach_to(
                batch, ["capture_id"], spread_by="line_id", how="anti"
            )
        )
        clean_and_merge(captures)

    return StreamJob(
        [checkpointed_writer(lines, output).foreachBatch(process_batch)],
        lambda: flows.read(spark).drop("identity"),
        before_start=lambda: process_pending_lines(
            Captures(read_files(), lines, catalog)
        ),
    )
