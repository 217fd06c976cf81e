"""Upsert and rescore day-partitioned archives of scored flows, and compact streaming archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
)

from flowlantern.functions.buckets import DAY, HOUR, MICROS, bucket_number, bucket_start
from flowlantern.models.classifier import Classifier
from flowlantern.schema import get_column_types
from flowlantern.sources import files
from flowlantern.sources.stores import (
    MICRO_BATCH,
    PART,
    BatchLog,
    KeyedTable,
    compacted_path,
)
from flowlantern.workspace import checkpoint_dataframe

# Flows whose ids differ only in this many low-order bits usually come from the same source.
_FAMILY_BITS = 20
# Flows with a null event time are bucketed by id prefix into this many negatively numbered partitions.
_NULL_TIME_PARTITIONS = 4096


def _table(path: str, schema_df: DataFrame) -> KeyedTable:
    id_prefix = shiftright("flow_id", _FAMILY_BITS)
    partition_key = coalesce(
        bucket_number("event_time", DAY),
        -1 - pmod(id_prefix, lit(_NULL_TIME_PARTITIONS)),
    )
    return KeyedTable(
        path, get_column_types(schema_df), ["flow_id"], partition_key, id_prefix
    )


def open_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open an archive written by ``archive_scored``."""
    return _table(path, spark.read.parquet(path).drop(PART))


def archive_scored(flows_df: DataFrame, model: Classifier, path: str) -> KeyedTable:
    """Score flows and upsert them, including their features, into the archive at ``path``."""
    scored_df = model.score(flows_df).withColumns(
        {"model_name": lit(model.name), "previous_prediction": lit(None).cast("double")}
    )
    archive = _table(path, scored_df)
    archive.upsert(scored_df)
    return archive


def rescore_recent(
    spark: SparkSession,
    archive: KeyedTable,
    model: Classifier,
    lookback_seconds: int = DAY,
) -> int:
    """Rescore the archive's last ``lookback_seconds`` of flows with ``model`` and return the updated row count.

    The old prediction is kept in ``previous_prediction``. Flows with a null event time or already scored by this
    model are skipped, so the job is idempotent. Only day partitions that overlap the lookback window are read.
    """
    archive.recover(spark)
    latest_micros = archive.latest(spark, "event_time")
    if latest_micros is None:
        return 0
    cutoff_micros = latest_micros - lookback_seconds * MICROS
    pending_df = (
        archive.read_from(spark, cutoff_micros // (DAY * MICROS))
        .filter(
            (col("event_time") > timestamp_micros(lit(cutoff_micros)))
            & (col("model_name") != model.name)
        )
        .withColumns(
            {"previous_prediction": col("prediction"), "model_name": lit(model.name)}
        )
    )
    if rescored_count := pending_df.count():
        archive.upsert(model.score(pending_df), in_place=True)
    return rescored_count


def compact_stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Compact the small files in the ``archive`` of a monitor or scoring job, which must not be running.

    Return an audit with the archive's totals and its file counts before and after compaction, per arrival hour.
    """
    has_batches = any(
        name.startswith(MICRO_BATCH) for name in files.list_directory(spark, path)
    )
    schema_df = spark.read.parquet(path if has_batches else compacted_path(path)).drop(
        MICRO_BATCH, PART
    )
    batch_log = BatchLog(path, get_column_types(schema_df))
    hour = bucket_start("arrived_at", HOUR).alias("hour_start")

    def count_files(output_col: str) -> DataFrame:
        hourly_files_df = (
            batch_log.read(spark).select(hour, input_file_name()).distinct()
        )
        return checkpoint_dataframe(
            hourly_files_df.groupBy("hour_start").agg(count("*").alias(output_col))
        )

    files_before_df = count_files("files_before")
    batch_log.compact(spark, "message_id", "arrived_at")
    grouped_by_hour = batch_log.read(spark).groupBy(hour)
    totals_df = grouped_by_hour.agg(
        count("*").alias("archived_rows"),
        count_distinct("message_id").alias("distinct_messages"),
        count_if(col("prediction") == 1).alias("attack_count"),
        avg("attack_probability").alias("mean_probability"),
    )
    return totals_df.join(files_before_df, "hour_start").join(
        count_files("files_after"), "hour_start"
    )
