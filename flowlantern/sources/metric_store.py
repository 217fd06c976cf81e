"""Storage for the metric points that monitors write and dashboards read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright, xxhash64

from flowlantern.functions.buckets import HOUR, MICROS
from flowlantern.functions.line_protocol import MEASUREMENT, format_line_protocol
from flowlantern.operators.timeseries import BATCH_KEY, Panel, build_panel_series
from flowlantern.schema import METRIC_POINT_TYPES
from flowlantern.sources import files
from flowlantern.sources.stores import KeyedTable, time_partition

# Each range of 2**_FAMILY_BITS consecutive batches from a monitor shares a key in the partition index.
_FAMILY_BITS = 10


@dataclass(frozen=True)
class MetricStore:
    """A table with one point per monitor and batch, partitioned by hour to avoid rewriting historical data.

    The table is created on the first write.
    """

    path: str

    def write(self, points_df: DataFrame) -> None:
        """Upsert one point per batch, replacing any previous version with the same timestamp."""
        self._table.upsert(points_df, in_place=True)

    def merge_latest(self, points_df: DataFrame) -> None:
        """Merge points, keeping the one with the latest timestamp per batch regardless of arrival order."""
        self._table.keep_newest(points_df, "point_time")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored points."""
        return self._table.read(spark)

    def panel(
        self, spark: SparkSession, panel: Panel, as_of: int | None = None
    ) -> DataFrame:
        """Run ``build_panel_series``, listing and reading only the hourly partitions in the panel's time range."""
        as_of = self._table.latest(spark, "point_time") if as_of is None else as_of
        if as_of is None:
            return build_panel_series(self.read(spark), panel)
        first_hour, last_hour = (
            (as_of - offset * MICROS) // (HOUR * MICROS)
            for offset in (panel.lookback_seconds, 0)
        )
        return build_panel_series(
            self._table.read(spark, range(first_hour, last_hour + 1)), panel, as_of
        )

    @property
    def _table(self) -> KeyedTable:
        key_group = xxhash64("source_tag", shiftright("batch_id", _FAMILY_BITS))
        return KeyedTable(
            self.path,
            METRIC_POINT_TYPES,
            BATCH_KEY,
            time_partition("point_time", HOUR),
            key_group,
        )


def export_lines(
    points_df: DataFrame, path: str, measurement: str = MEASUREMENT
) -> DataFrame:
    """Export points as line protocol files for a time-series database and return the written lines.

    The database keeps one point per tag and timestamp, so duplicates are harmless and need no deduplication shuffle.
    """
    spark = points_df.sparkSession
    points_df.select(format_line_protocol(measurement)).write.mode("overwrite").text(
        files.validate_overwrite_path(spark, path)
    )
    return spark.read.text(path).toDF("line")
