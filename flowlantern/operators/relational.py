"""Ranking and aggregation helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, spark_partition_id

from flowlantern.workspace import checkpoint_dataframe


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit to each input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum in ``order`` and a grand total ``<name>_total`` for each entry in ``amounts``.

    Both are computed per group of ``keys``, which must not be null. Rows are range-partitioned and summed
    in parallel; only one subtotal per partition and key goes through the cross-partition window.
    """
    partitioned_df = df.withColumns(dict(amounts)).repartitionByRange(*keys, *order)
    partitioned_df = checkpoint_dataframe(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "_range",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets_df.hint("merge"), [*keys, "_range"])
        .withColumns(
            {
                name: col(f"_before_{name}") + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("_range", *(f"_before_{name}" for name in amounts))
    )


def add_row_index(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a consecutive, zero-based row index in ``order``."""
    indexed_df = add_running_totals(df, order, {name: lit(1)})
    return indexed_df.withColumn(name, col(name) - 1).drop(f"{name}_total")


def add_grand_total_group(subtotals_df: DataFrame, key: str) -> DataFrame:
    """Duplicate every row with a null ``key``, so that grouping by the key also produces a grand total.

    One all-null row is added, so the grand total group exists even for an empty input.
    """
    exploded_df = subtotals_df.withColumn(key, explode(array(col(key), lit(None))))
    return exploded_df.unionByName(
        subtotals_df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0 if there are no values."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
