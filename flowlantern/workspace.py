"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowlantern.schema import to_ddl
from flowlantern.session import is_local_mode, temporary_settings
from flowlantern.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# With a spare concurrent file writer, a task holding a single bucket streams it to disk without sorting it first.
_STREAM_BUCKETS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
# A row can be several megabytes, so the writer must check the row group size after every row.
_STEP_FORMAT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "200",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = f"{tempfile.gettempdir()}/flowlantern-{uuid.uuid4().hex}"
        files.make_temp_folder(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty working directory under the shared directory. It is deleted when the application exits."""
    work_dir = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, work_dir)
    return work_dir


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage.

    Checkpointing preserves Spark's size estimate. Each join multiplies these estimates, so in a loop they soon reach
    millions of digits. Use ``materialize_to_parquet`` instead for results passed between iterations.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Pin the partitioning of ``rows`` without computing them, so every read gets the same rows in each partition."""
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


def materialize_to_parquet(
    rows: DataFrame, path: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, overwriting any existing table, and read the result back.

    Unlike a checkpoint, this allows column pruning downstream. ``path`` defaults to a new working directory.
    Pass ``spark`` to read the table back in a different session from that of ``rows``.
    """
    spark = spark or rows.sparkSession
    # Dictionary encoding saves 10% of the space but doubles write time, so it only pays off for long-lived tables.
    writer = rows.write.option("parquet.enable.dictionary", path is not None)
    path = path or f"{make_work_folder(spark, 'step')}/rows"
    writer.mode("overwrite").parquet(files.validate_overwrite_path(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query's shuffle files are deleted when the query finishes.

    Wrap concurrent jobs that use ``IntermediateTables`` in it, or one could reset the setting while another is running.
    """
    return temporary_settings(spark, _DROP_SHUFFLES)


class IntermediateTables:
    """Manages the intermediate tables of a long-running job so that it can free disk space as it progresses."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = make_work_folder(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, deleting upstream shuffle files that are no longer needed."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with temporary_settings(self.spark, _DROP_SHUFFLES):
            rows.write.options(**_STEP_FORMAT).parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Store ``rows``, already partitioned by ``key``, as a bucketed table so grouping by it needs no shuffle."""
        table_name = f"step_{uuid.uuid4().hex}"
        path = f"{self.folder}/{table_name}"
        try:
            with temporary_settings(self.spark, _DROP_SHUFFLES | _STREAM_BUCKETS):
                rows.write.bucketBy(num_buckets, key).saveAsTable(
                    table_name, "parquet", path=path, **_STEP_FORMAT
                )
            table = self.spark.table(table_name)
        finally:
            # Spark reads bucketing metadata only from the catalog. The files and DataFrame stay valid after the drop.
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. Call this only after all dependent results are materialized."""
        for table in tables:
            files.delete_path(self.spark, self._paths.pop(table))

    def release_all_but(self, *tables_to_keep: DataFrame) -> None:
        """Delete every stored table except ``tables_to_keep``."""
        self.release(*self._paths.keys() - set(tables_to_keep))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, e.g. for a report. Uses Arrow so reads need no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(types)}
    return spark.createDataFrame(pa.table(columns), to_ddl(types))
