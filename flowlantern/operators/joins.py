"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StructField, TimestampType

from flowlantern.schema import quoted
from flowlantern.session import SHUFFLE_PARTITIONS
from flowlantern.workspace import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
# A key counts as hot only above this fraction of the rows, which bounds the size of the hot key table.
_HOT_SHARE = 1 / 10_000
# Key frequencies in a stream are not known in advance, so every key gets this many salts.
_STREAM_SALTS = 32
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


class Lookup:
    """A reusable lookup table. It is materialized once, and its size is estimated from all of its rows."""

    def __init__(self, rows: DataFrame):
        self.rows = checkpoint_dataframe(rows)
        size_bytes = _total(self.rows, _estimate_row_bytes(rows))
        self.is_empty = size_bytes == 0
        self.fits_broadcast = size_bytes <= BROADCAST_BYTES

    def attach_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join the lookup to a batch or streaming DataFrame without sending all rows of a hot key to one task.

        Uses a broadcast join if the lookup fits in ``BROADCAST_BYTES``. Otherwise both sides are shuffled, and
        hot keys are salted with a hash of column ``spread_by``. Detecting them takes an extra scan of ``rows``.
        """
        keys = list(keys)
        if self.fits_broadcast:
            return rows.join(broadcast(self.rows), keys, how)
        add_salt_counts = _build_salt_count_transform(rows, keys)
        # Null join keys never match, so those rows can take any salt.
        has_key = expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        salt_hash = xxhash64(spread_by)
        salted_df = add_salt_counts(rows).withColumn(
            "_salt", when(has_key, pmod(salt_hash, "_salts")).otherwise(salt_hash)
        )
        replicated_df = add_salt_counts(self.rows).withColumn(
            "_salt", _explode_range("_salts")
        )
        return (
            salted_df.drop("_salts")
            .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
            .drop("_salt")
        )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a single-use lookup table with ``Lookup.attach_to``."""
    return Lookup(lookup_df).attach_to(rows, keys, spread_by=spread_by, how=how)


def apply_in_shards(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    spread_by: str,
    shard_rows: int,
) -> DataFrame:
    """Apply ``func`` to each key in shards of about ``shard_rows`` rows, cogrouped with all matching ``partners``.

    A key may have any number of ``rows``, but its ``partners`` must fit in a single task. Both tables passed
    to ``func`` have an additional ``shard`` column.
    """
    spark = rows.sparkSession
    shard_counts = Lookup(
        rows.groupBy(key).agg(ceil(F.count("*") / shard_rows).alias("_shards"))
    )
    sharded_df = shard_counts.attach_to(rows, [key], spread_by=spread_by).select(
        *map(quoted, rows.columns), pmod(xxhash64(spread_by), "_shards").alias("shard")
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    aliases = [col(quoted(name)).alias(name) for name in partners.columns]
    replicated_df = shard_counts.attach_to(partners, [key], spread_by=key).select(
        *aliases, _explode_range("_shards").alias("shard")
    )
    # Set the partition count explicitly: Spark sizes partitions by bytes, a poor proxy for a shard's compute cost.
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    left, right = (
        df.repartition(num_partitions, key, "shard").groupBy(key, "shard")
        for df in (sharded_df, replicated_df)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _total(rows: DataFrame, column: Column) -> int:
    """Sum ``column``, returning 0 if there are no values.

    An ``Observation`` would avoid this job, but in Spark 4.1 it breaks MLlib models fitted in the same session.
    """
    return rows.agg(F.sum(column)).collect()[0][0] or 0


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Conservatively estimate each row's size in a broadcast table, in bytes."""

    def build_size_sql(field: StructField) -> str:
        if isinstance(field.dataType, NumericType | TimestampType):
            return "8"
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            return f"8L * coalesce(array_size({quoted(field.name)}), 0)"
        return f"4L * coalesce(octet_length(string({quoted(field.name)})), 0)"

    return expr(
        " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *map(build_size_sql, rows.schema)])
    )


def _build_salt_count_transform(
    rows: DataFrame, keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``_salts``, the number of salts for each key, to either side of a join."""
    if rows.isStreaming:
        return lambda df: df.withColumn("_salts", lit(_STREAM_SALTS))
    count = col("count")
    candidates_df = checkpoint_dataframe(
        rows.groupBy(*keys).count().filter(count > ROWS_PER_SALT)
    )
    candidate_row_count = _total(candidates_df, count)
    if not candidate_row_count:
        return lambda df: df.withColumn("_salts", lit(1))
    rows_per_salt = max(ROWS_PER_SALT, candidate_row_count * _HOT_SHARE)
    hot_keys_df = broadcast(
        candidates_df.filter(count > rows_per_salt).select(
            *keys, ceil(count / rows_per_salt).alias("_salts")
        )
    )
    return lambda df: df.join(hot_keys_df, keys, "left").fillna(1, ["_salts"])


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count) - 1))
