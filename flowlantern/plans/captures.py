"""Queries on raw CSV captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from flowlantern.jobs.replay import run_detection_pipeline
from flowlantern.operators.captures import (
    absent_features,
    describe_fields,
    parse_raw_flows,
)
from flowlantern.operators.cleaning import cleaning_funnel, rejected_lines
from flowlantern.sources.tables import Tables
from flowlantern.streaming.captures import clean_continuously
from flowlantern.workspace import materialize_to_parquet, make_work_folder


def describe_capture_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each capture's columns: resolved name, role, inferred type, and missing and infinite counts."""
    return describe_fields(Tables(spark, folder).captures)


def capture_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """List the model features missing from each capture, which scoring would silently default to 0."""
    return absent_features(Tables(spark, folder).captures)


def union_raw_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Union all captures into one typed table without cleaning, for inspecting raw flow meter output."""
    return parse_raw_flows(Tables(spark, folder).captures)


def capture_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns remaining in each capture after each cleaning step."""
    return cleaning_funnel(Tables(spark, folder).captures)


def quarantine_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected lines and their rejection reasons to a quarantine table, for tracing faulty flow meters."""
    return materialize_to_parquet(
        rejected_lines(Tables(spark, folder).captures),
        f"{make_work_folder(spark, 'cleaning')}/quarantine",
    )


def clean_capture_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stream of capture lines, then count the stored rows per capture and label."""
    tables = Tables(spark, folder)
    lines = tables.stream("capture_lines")
    output_dir = make_work_folder(spark, "cleaning")
    flows = clean_continuously(
        lines, lambda: tables.read("capture_files"), output_dir, tables.catalog
    ).run()
    return flows.groupBy("capture_id", "label").agg(count("*").alias("kept_lines"))


def captures_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline (clean, publish, score and alert) and return metrics per capture."""
    tables = Tables(spark, folder)
    return run_detection_pipeline(
        tables.captures, tables.forest(), make_work_folder(spark, "screening")
    )
