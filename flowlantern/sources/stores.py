"""Parquet tables with idempotent writes, so a restarted job can safely replay a write.

The tables are plain partitioned directories that any Parquet reader can open. Each supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from flowlantern.concurrency import side_by_side
from flowlantern.functions.buckets import HOUR, bucket_number
from flowlantern.operators.joins import Lookup, join_lookup
from flowlantern.operators.relational import top_n_per_key
from flowlantern.schema import to_ddl, quoted
from flowlantern.sources import files

PART = "part"
MICRO_BATCH = "micro_batch"

_INDEX_TYPES = {"family": "bigint", "holder": "bigint"}
_INDEX_BUCKETS = 4

MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, file_format: str = "parquet"
) -> None:
    """Write ``rows`` partitioned by ``partition_col``, overwriting only the affected partitions."""
    rows.write.save(
        path,
        file_format,
        "overwrite",
        partitionBy=partition_col,
        partitionOverwriteMode="dynamic",
    )


def read_or_empty(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(to_ddl(types)).parquet(path)
        if files.exists(spark, path)
        else no_rows(spark, types)
    )


def no_rows(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer skip the scan."""
    return spark.createDataFrame([], to_ddl(types)).limit(0)


def time_partition(time_col: str, seconds: int) -> Column:
    """Build a partition expression with time buckets of ``seconds``. Nulls go to -1, the bucket before the epoch."""
    return coalesce(bucket_number(time_col, seconds), lit(-1))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key. Merges read and rewrite only the affected partitions.

    ``partition`` computes each row's numeric partition ID. If a key can move between partitions, ``family`` must
    compute a numeric key group shared by keys written at about the same time. An index from key groups to
    partitions then locates a key's existing row without a full table scan.
    """

    path: str
    types: Mapping[str, str]
    keys: Sequence[str]
    partition: Column
    family: Column | None = None

    def parts(self, spark: SparkSession) -> list[int]:
        """List the table's partition IDs in ascending order."""
        return _list_partitions(spark, self.path)

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return _collect_distinct_partitions(rows, self.partition)

    def read(
        self, spark: SparkSession, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        types = {**self.types, PART: "bigint"}
        if parts is None:
            return read_or_empty(spark, self.path, types).drop(PART)
        existing_parts = [
            part for part in parts if files.exists(spark, self._folder(part))
        ]
        if not existing_parts:
            return no_rows(spark, self.types)
        df = (
            spark.read.schema(to_ddl(types))
            .option("basePath", self.path)
            .parquet(*map(self._folder, existing_parts))
        )
        return df.filter(
            col(PART).between(min(existing_parts), max(existing_parts))
        ).drop(PART)

    def read_from(self, spark: SparkSession, first_part: int) -> DataFrame:
        """Read the partitions with IDs greater than or equal to ``first_part``."""
        return self.read(
            spark, [part for part in self.parts(spark) if part >= first_part]
        )

    def latest(self, spark: SparkSession, time: str) -> int | None:
        """Return the maximum ``time`` in epoch microseconds, or None if there is none.

        The table must be partitioned by ``time``. Partitions are read newest first until a value is found.
        """
        max_time = unix_micros(F.max(time))
        max_times = (
            self.read(spark, [part]).agg(max_time).first()[0]
            for part in reversed(self.parts(spark))
        )
        return next((micros for micros in max_times if micros is not None), None)

    def append(self, rows: DataFrame) -> None:
        """Append rows with new keys without rewriting existing files."""
        self._with_part(rows).write.mode("append").partitionBy(PART).parquet(self.path)

    def upsert(
        self, updates_df: DataFrame, *, few_files: bool = False, in_place: bool = False
    ) -> None:
        """Insert rows, replacing existing rows with the same key.

        ``few_files`` reduces the file count at the cost of an extra shuffle. ``in_place`` skips the index lookup
        and requires that no key moves between partitions.
        """

        def apply_updates(existing_df: DataFrame | None, rows: DataFrame) -> DataFrame:
            if existing_df is not None:
                updated_keys_df = rows.select(struct(*self.keys).alias("_key"))
                rows = existing_df.join(
                    updated_keys_df, struct(*self.keys) == col("_key"), "anti"
                ).unionByName(rows)
            return self._with_part(rows).hint("rebalance", PART) if few_files else rows

        self.merge(updates_df, apply_updates, in_place=in_place)

    def keep_newest(self, updates_df: DataFrame, time: str) -> None:
        """Merge updates, keeping the row with the latest ``time`` per key across existing and new rows."""

        def select_latest(
            existing_df: DataFrame | None, new_df: DataFrame
        ) -> DataFrame:
            latest_df = top_n_per_key(
                new_df if existing_df is None else existing_df.unionByName(new_df),
                self.keys,
                [desc(time)],
            )
            return self._with_part(latest_df).hint("rebalance", PART)

        self.merge(updates_df, select_latest)

    def keep_first(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Merge ``rows``, keeping the first row per key when sorted by ``order``.

        ``rows`` must have unique keys and is evaluated more than once. Retained rows are appended, and a partition
        is rewritten only if it contains a superseded row.
        """
        spark = rows.sparkSession
        keys = list(self.keys)
        sort_key = struct(*order)
        if files.exists(spark, self.path):
            self.recover(spark)
            existing_df = self.read(spark, self.parts_of(rows)).select(
                *keys, sort_key.alias("_known")
            )
            conflicts = rows.select(
                *keys, sort_key.alias("_new"), self.partition.alias(PART)
            ).join(existing_df, keys)
            conflicts = Lookup(
                conflicts.select(
                    *keys, PART, (col("_new") < col("_known")).alias("_overtakes")
                )
            )
            if stale_parts := _collect_distinct_partitions(
                conflicts.rows.filter("_overtakes"), PART
            ):
                flagged_df = conflicts.attach_to(
                    self.read(spark, stale_parts), keys, spread_by=order[-1], how="left"
                )
                self.replace(
                    flagged_df.filter("_overtakes IS NOT TRUE"), may_empty=stale_parts
                )
            rows = conflicts.attach_to(
                rows, keys, spread_by=order[-1], how="left"
            ).filter("_overtakes IS NOT FALSE")
        self.append(rows)

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFunction, *, in_place: bool = False
    ) -> list[int] | None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)`` and return their IDs.

        For a new table, ``existing_df`` is None and the method returns None, since the whole table is written.
        """
        spark = updates_df.sparkSession
        updates_df = updates_df.selectExpr(*map(quoted, self.types))
        if not files.exists(spark, self.path):
            self._note_families(updates_df)
            self.replace(merge_fn(None, updates_df))
            return None
        self.recover(spark)
        updates_df.persist()
        try:
            self._note_families(updates_df)
            previous_parts = (
                set()
                if in_place or self.family is None
                else self._parts_holding(updates_df)
            )
            affected_parts = sorted(self.parts_of(updates_df) | previous_parts)
            self.replace(
                merge_fn(self.read(spark, affected_parts), updates_df),
                may_empty=previous_parts,
            )
            return affected_parts
        finally:
            updates_df.unpersist()

    def replace(self, rows: DataFrame, may_empty: Iterable[int] = ()) -> None:
        """Overwrite the partitions that ``rows`` belong to, and truncate any others listed in ``may_empty``.

        Rows are written once to a staging directory, and the files are then moved into the table. The swap is not
        atomic, so a marker is written first to let ``recover`` complete it after a crash.
        """
        spark = rows.sparkSession
        rows = self._with_part(rows)
        if not files.exists(spark, self.path):
            replace_partitions(rows, self.path, PART)
            return
        rows.write.save(
            self._pending,
            "parquet",
            "overwrite",
            partitionBy=PART,
            partitionOverwriteMode="static",
        )
        stale_parts = sorted({*_list_partitions(spark, self._pending), *may_empty})
        files.write_json(spark, self._note("swap"), stale_parts)
        self.recover(spark)

    def recover(self, spark: SparkSession) -> None:
        """Commit the files staged by the last ``replace``, if the swap is still pending."""
        stale_parts = files.read_json(spark, self._note("swap"))
        if stale_parts is None:
            return
        if not files.read_json(spark, self._note("cleared")):
            stale_dirs = [
                part_dir
                for part_dir in map(self._folder, stale_parts)
                if files.exists(spark, part_dir)
            ]
            empty_df = no_rows(spark, self.types)
            side_by_side(
                spark,
                *(
                    partial(empty_df.write.parquet, part_dir, "overwrite")
                    for part_dir in stale_dirs
                ),
            )
            files.write_json(spark, self._note("cleared"), True)
        for part in _list_partitions(spark, self._pending):
            files.move_files(
                spark, f"{self._pending}/{PART}={part}", self._folder(part)
            )
        files.write_json(spark, self._note("swap"), None)

    def _parts_holding(self, updates_df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that currently contain an updated key."""
        spark = updates_df.sparkSession
        index = self._index
        key_groups_df = updates_df.select(self.family.alias("family")).distinct()
        candidate_parts = _collect_distinct_partitions(
            index.read(spark, index.parts_of(key_groups_df)).join(
                key_groups_df, "family"
            ),
            "holder",
        )
        existing_df = self.read(spark, candidate_parts)
        keys = self.keys
        return self.parts_of(
            join_lookup(
                existing_df,
                updates_df.select(*keys).distinct(),
                keys,
                spread_by=keys[-1],
                how="semi",
            )
        )

    def _note_families(self, rows: DataFrame) -> None:
        """Update the partition index before ``rows`` are written, so it always covers every stored row."""
        if self.family is None:
            return
        spark, index = rows.sparkSession, self._index
        index.recover(spark)
        if is_new_index := not files.exists(spark, index.path):
            rows = rows.unionByName(self.read(spark))
        entries_df = rows.select(
            self.family.alias("family"), self.partition.alias("holder")
        ).distinct()
        if is_new_index or entries_df.subtract(index.read(spark)).count():
            index.upsert(entries_df, few_files=True)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.types)).withColumn(
            PART, self.partition
        )

    def _folder(self, part: int) -> str:
        return f"{self.path}/{PART}={part}"

    def _note(self, name: str) -> str:
        return f"{self._pending}/_{name}.json"

    @property
    def _pending(self) -> str:
        return f"{self.path}/_merge"

    @property
    def _index(self) -> KeyedTable:
        bucket = pmod(xxhash64("family"), lit(_INDEX_BUCKETS))
        return KeyedTable(
            f"{self.path}_index", _INDEX_TYPES, list(_INDEX_TYPES), bucket
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by micro-batch, which ``compact`` merges into a table partitioned by hour."""

    path: str
    types: Mapping[str, str]

    def append(self, rows: DataFrame, micro_batch: int) -> None:
        """Write a micro-batch, overwriting its previous rows if it is replayed."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{MICRO_BATCH}={micro_batch}")

    def read_batch(self, spark: SparkSession, micro_batch: int) -> DataFrame:
        """Read a micro-batch that has not been compacted."""
        return spark.read.schema(to_ddl(self.types)).parquet(
            f"{self.path}/{MICRO_BATCH}={micro_batch}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all compacted and uncompacted rows with their ``micro_batch`` ID."""
        log_df = read_or_empty(spark, self.path, self._numbered)
        last_compacted_batch = files.read_json(spark, self._compacted_note)
        if last_compacted_batch is None:
            return log_df
        is_compacted = col(MICRO_BATCH) <= last_compacted_batch
        compacted_df = read_or_empty(
            spark, compacted_path(self.path), self._numbered
        ).drop(PART)
        return compacted_df.filter(is_compacted).unionByName(
            log_df.filter(~is_compacted)
        )

    def compact(self, spark: SparkSession, key: str, time: str) -> None:
        """Compact small micro-batch files into hourly partitions of ``time``. Must not run concurrently with appends.

        Rows are upserted by their unique ``key`` before the log is truncated, so an interrupted or repeated
        compaction, or a later micro-batch replay, causes no data loss or duplicates.
        """
        log_df = read_or_empty(spark, self.path, self._numbered)
        last_batch = log_df.agg(F.max(MICRO_BATCH)).first()[0]
        if last_batch is not None:
            log_dir = files.validate_overwrite_path(
                spark, self.path, f"{MICRO_BATCH}=*"
            )
            hourly_table = KeyedTable(
                compacted_path(self.path),
                self._numbered,
                [key],
                time_partition(time, HOUR),
            )
            hourly_table.upsert(log_df, few_files=True)
            files.write_json(
                spark,
                self._compacted_note,
                max(last_batch, files.read_json(spark, self._compacted_note) or 0),
            )
            truncate_writer = no_rows(spark, self._numbered).write.option(
                "partitionOverwriteMode", "static"
            )
            truncate_writer.parquet(log_dir, "overwrite", partitionBy=MICRO_BATCH)

    @property
    def _numbered(self) -> dict[str, str]:
        return {**self.types, MICRO_BATCH: "bigint"}

    @property
    def _compacted_note(self) -> str:
        return f"{compacted_path(self.path)}/_through.json"


def compacted_path(log_path: str) -> str:
    """Return the path of a batch log's compacted table."""
    return f"{log_path}_by_hour"


def _list_partitions(spark: SparkSession, path: str) -> list[int]:
    parsed_names = (name.partition("=") for name in files.list_directory(spark, path))
    return sorted(int(value) for column, _, value in parsed_names if column == PART)


def _collect_distinct_partitions(rows: DataFrame, partition: Column | str) -> set[int]:
    """Collect the distinct partition IDs of ``rows``. The result size is bounded by the table's partition count."""
    return {part for (part,) in rows.select(partition).distinct().collect()}
