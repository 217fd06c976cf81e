"""Helpers for starting, draining and restarting streaming queries.

Every streaming job owns one output directory, which holds its tables and its ``checkpoint``. Restarting the job
with the same directory resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlantern.schema import get_column_types
from flowlantern.sources import files
from flowlantern.sources.stores import BatchLog, KeyedTable, read_or_empty


@dataclass(frozen=True)
class StreamJob:
    """A set of configured stream writers and a callable that reads their output."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    before_start: Callable[[], None] | None = None

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries. Without a ``trigger_interval`` (e.g. "10 seconds"), process available data and stop."""
        if self.before_start:
            self.before_start()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Run until the queries terminate and return the stored result. If one query fails, stop them all."""
        queries = self.start(trigger_interval)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.result()


def checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the job's output directory."""
    return stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")


def open_batch_log(stream: DataFrame, output: str, name: str) -> BatchLog:
    """Open a batch log with the schema of ``stream`` in the job's output directory.

    Raises ``FileExistsError`` if the log exists but the checkpoint is missing, because batch ids would restart
    at 0 and overwrite existing batches.
    """
    path = f"{output}/{name}"
    if files.exists(stream.sparkSession, path) and not files.exists(
        stream.sparkSession, f"{output}/checkpoint"
    ):
        raise FileExistsError(
            f"{path} was written by a job whose checkpoint is gone; use a new output folder"
        )
    return BatchLog(path, get_column_types(stream))


def append_to_table(stream: DataFrame, output: str, name: str) -> StreamJob:
    """Append a stream to a Parquet table with exactly-once semantics."""
    path = f"{output}/{name}"
    writer = checkpointed_writer(stream, output).format("parquet").option("path", path)
    return StreamJob(
        [writer],
        lambda: read_or_empty(stream.sparkSession, path, get_column_types(stream)),
    )


def maintain_table(
    aggregates: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    partition: Column,
) -> StreamJob:
    """Upsert a streaming aggregation into a table, rewriting only what each micro-batch changes."""
    table = KeyedTable(
        f"{output}/{name}", get_column_types(aggregates), keys, partition
    )
    writer = checkpointed_writer(aggregates, output).outputMode("update")
    return StreamJob(
        [writer.foreachBatch(lambda updates, _: table.upsert(updates))],
        lambda: table.read(aggregates.sparkSession),
    )
