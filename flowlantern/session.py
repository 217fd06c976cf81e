"""Spark session configuration tuned for wide flow tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Applied only to sessions created by this library.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prevent long-running streams from accumulating micro-batch checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code evicted from this cache must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# None of these settings affects query results.
_DEFAULTS = {
    # Whole-stage codegen for 76 columns emits one method that the JVM JIT-compiles slowly, or never above 8,000 bytes.
    # With these limits Spark splits such stages into small methods, which run five to seven times faster.
    "spark.sql.codegen.maxFields": "60",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Filter inference time doubles with each aliased column referenced in a predicate.
    "spark.sql.constraintPropagation.enabled": "false",
    # Parquet has no statistics for Spark's default INT96 timestamps, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that retain state for every key must store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DEFAULTS = {
    # Flow tables compress so well that even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Without Hadoop's native library, the default manager spawns several processes for every local rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's performance defaults without overriding values already set on the session."""
    defaults = dict(_DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        defaults |= _LOCAL_DEFAULTS | {SHUFFLE_PARTITIONS: str(cores)}
    elif spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Adaptive query execution can coalesce shuffle partitions but cannot add more.
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            max(200, 4 * cores)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "flowlantern", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and the shared directory come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())
