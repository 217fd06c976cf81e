"""Read a directory tree of CSV captures, each with its own header."""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from flowlantern.catalog import CATALOG, Catalog
from flowlantern.operators.captures import Captures
from flowlantern.operators.joins import Lookup
from flowlantern.sources import files
from flowlantern.sources.flow_files import decode_uri_path
from flowlantern.workspace import pin_partitions


def read_captures(
    spark: SparkSession,
    root: str,
    pattern: str = "*.csv",
    catalog: Catalog = CATALOG,
    modified_after: int | None = None,
    hash_relative_path: bool = False,
) -> Captures:
    """Read the files under ``root`` whose names match ``pattern`` as captures.

    Spark's CSV reader would apply one header to all files and hide malformed lines, so the files are read
    as text, with large files split into blocks that are read in parallel. A first pass extracts the headers and
    counts the lines per block without copying the text. ``line_id`` is the line number in the file (the header is 1).

    ``capture_id`` is a hash of the file path. With ``hash_relative_path``, the path is relative to ``root``, so IDs
    stay stable if the directory is moved. ``delivered_at`` is the file modification time. Files modified at or
    before ``modified_after`` (epoch microseconds) are never opened.
    """
    text_df = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter=pattern)
    if modified_after is not None:
        text_df = text_df.filter(
            col("_metadata.file_modification_time")
            > timestamp_micros(lit(modified_after))
        )
    uri = col("_metadata.file_path")
    counter = col("counter")
    indexed_df = text_df.select(
        xxhash64(
            replace(uri, lit(files.qualify_path(spark, root)))
            if hash_relative_path
            else uri
        ).alias("capture_id"),
        struct(
            uri.alias("uri"),
            col("_metadata.file_modification_time").alias("delivered_at"),
        ).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line_text"),
    )
    indexed_df = pin_partitions(indexed_df)
    lines_before = F.sum("lines").over(
        Window.partitionBy("capture_id").orderBy("block")
    ) - col("lines")
    # Including collect_set makes Spark use hash aggregation instead of sorting all the text.
    block_stats_df = indexed_df.groupBy("capture_id", "block").agg(
        F.min(counter).alias("first"),
        count("*").alias("lines"),
        min_by("line_text", counter).alias("header_line"),
        collect_set("file")[0].alias("origin"),
    )
    block_lookup = Lookup(block_stats_df.withColumn("lines_before", lines_before))
    headers_df = block_lookup.rows.filter(col("lines_before") == 0).select(
        "capture_id",
        decode_uri_path("origin.uri").alias("file_path"),
        "origin.delivered_at",
        "header_line",
    )
    # Both passes run the same tasks, so their counters match unless a file changes.
    line_offset = counter - col("first")
    line_number = when(
        line_offset.between(0, col("lines") - 1), col("lines_before") + line_offset + 1
    )
    lines_df = block_lookup.attach_to(
        indexed_df, ["capture_id", "block"], spread_by="counter", how="left"
    ).select(
        line_number.otherwise(
            raise_error("the captures changed while they were read")
        ).alias("line_id"),
        "capture_id",
        "line_text",
    )
    return Captures(headers_df, lines_df.filter(col("line_id") > 1), catalog)
