"""Deduplication of streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``keys``. A row with a new key is kept no matter how late it arrives.

    By default, state is retained indefinitely. With a ``horizon`` such as "7 days", a key expires that long after it
    was read, and a duplicate arriving after that is emitted again. The watermark uses processing time, because an
    event-time watermark would silently drop late rows.
    """
    if not horizon:
        return stream.dropDuplicates(list(keys))
    watermarked = stream.withColumn("_read_at", current_timestamp()).withWatermark(
        "_read_at", horizon
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_read_at")
