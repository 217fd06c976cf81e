"""Message topics backed by Kafka or by a directory of Parquet files.

A message is a row with a ``payload``, an ``arrived_at`` timestamp assigned by the topic, and header columns.
The first column is the message id.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    regexp_extract,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from flowlantern.schema import to_ddl
from flowlantern.sources import files

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_BATCH_BYTES_PER_CORE = 2**30
# A Kafka partition with more new records than this is split across multiple tasks.
_RECORDS_PER_TASK = 100_000


def build_file_stream_reader(
    spark: SparkSession, types: Mapping[str, str], max_files: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that limits each micro-batch to ``max_files`` files, or by default 1 GiB per core."""
    reader = spark.readStream.schema(to_ddl(types))
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


class Topic(Protocol):
    """A stream of messages that jobs publish to and subscribe to."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic. Missing headers are read back as null."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages currently in the topic as a batch DataFrame."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def subscribe_from_latest(
        self, spark: SparkSession, subscriber_dir: str
    ) -> DataFrame:
        """Stream the messages published after the job with output directory ``subscriber_dir`` first started."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. ``batch_limit`` is the maximum number of files per micro-batch."""

    path: str
    types: Mapping[str, str]
    batch_limit: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """See ``Topic``. Each call writes to its own subdirectory, so producers can publish concurrently."""
        if "arrived_at" not in messages.columns:
            messages = messages.withColumn("arrived_at", current_timestamp())
        columns = (
            col(name).cast(sql_type)
            for name, sql_type in self.types.items()
            if name in messages.columns
        )
        messages.select(*columns).write.parquet(
            f"{self.path}/delivery-{time.time_ns() // 1000}-{uuid.uuid4().hex}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """See ``Topic``."""
        files.make_folder(spark, self.path)
        return (
            spark.read.schema(to_ddl(self.types))
            .options(**_RECURSIVE_READ_OPTIONS)
            .parquet(self.path)
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """See ``Topic``."""
        files.make_folder(spark, self.path)
        return (
            build_file_stream_reader(spark, self.types, self.batch_limit)
            .options(**_RECURSIVE_READ_OPTIONS)
            .parquet(self.path)
        )

    def subscribe_from_latest(
        self, spark: SparkSession, subscriber_dir: str
    ) -> DataFrame:
        """See ``Topic``. The first run saves the latest delivery time; files up to that cutoff are never opened."""
        messages = self.subscribe(spark)
        cutoff_path = f"{subscriber_dir}/start.json"
        cutoff_micros = files.read_json(spark, cutoff_path)
        if cutoff_micros is None:
            listing = (
                spark.read.format("binaryFile")
                .options(**_RECURSIVE_READ_OPTIONS)
                .load(self.path)
            )
            cutoff_micros = listing.agg(F.max(_delivery_time_micros())).first()[0] or 0
            files.write_json(spark, cutoff_path, cutoff_micros)
        return messages.filter(_delivery_time_micros() > cutoff_micros)


def _delivery_time_micros() -> Column:
    """Return the publish start time from a file's path, or an external file's modification time, in microseconds."""
    path_micros = regexp_extract(
        "_metadata.file_path", r"/delivery-(\d+)-\w+/[^/]+$", 1
    ).try_cast("long")
    return coalesce(path_micros, unix_micros("_metadata.file_modification_time"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless records. ``batch_limit`` is the maximum number of records per micro-batch.

    Spark's Kafka connector must be on the classpath. ``options`` are passed through to it, e.g. for encryption.
    """

    servers: str
    name: str
    types: Mapping[str, str]
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """See ``Topic``."""
        writer = self.to_records(messages).write.format("kafka").options(**self.options)
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """See ``Topic``."""
        return self.from_records(
            spark.read.format("kafka").options(**self.reader_options("earliest")).load()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """See ``Topic``."""
        return self._stream(spark, "earliest")

    def subscribe_from_latest(
        self, spark: SparkSession, subscriber_dir: str
    ) -> DataFrame:
        """See ``Topic``. The connector itself saves the initial offsets in the job's checkpoint."""
        return self._stream(spark, "latest")

    def _stream(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(starting_offsets))
            .load()
        )

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading from ``starting_offsets``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.options,
        }
        return options | (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Serialize messages to Kafka records. Headers are encoded as text, with timestamps as epoch microseconds."""

        def encode_header(name: str) -> Column:
            value = unix_micros(name) if self.types[name] == "timestamp" else col(name)
            return struct(
                lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )

        headers = array(
            *(
                encode_header(name)
                for name in self.types
                if name in messages.columns and name != "payload"
            )
        )
        return messages.select(
            col("payload").cast("binary").alias("value"),
            headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka records to messages. A missing id is derived from the record's partition and offset."""

        def decode_header(name: str, sql_type: str) -> Column:
            text = get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
                "value"
            ].cast("string")
            return (
                timestamp_micros(text.try_cast("long"))
                if sql_type == "timestamp"
                else text.try_cast(sql_type)
            )

        columns = {
            name: decode_header(name, sql_type) for name, sql_type in self.types.items()
        }
        id_name = next(iter(self.types))
        overrides = {
            id_name: coalesce(
                columns[id_name],
                shiftleft(col("partition").cast("long"), 48) + col("offset"),
            ),
            "topic_partition": col("partition"),
            "arrived_at": col("timestamp"),
            "payload": col("value").cast("string"),
        }
        return records.select(
            *(
                overrides.get(name, column).alias(name)
                for name, column in columns.items()
            )
        )


def open_topic(
    address: str, types: Mapping[str, str], batch_limit: int | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port,host:port/name?option=value``; treat any other address as a directory."""
    url = urlparse(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            url.netloc,
            url.path.lstrip("/"),
            types,
            batch_limit,
            dict(parse_qsl(url.query)),
        )
    return FolderTopic(address, types, batch_limit)
