"""Tests for joins, rankings and running totals on skewed data, where one key accounts for a third of the rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
)

from flowlantern.operators import joins
from flowlantern.operators.joins import Lookup, apply_in_shards, join_lookup
from flowlantern.operators.relational import (
    add_row_index,
    add_running_totals,
    union_by_name,
)
from flowlantern.sources.topics import FolderTopic
from flowlantern.streaming.job import append_to_table
from tests.comparing import assert_same_rows, collect_rows
from tests.settings import spark_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id % 100 END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(-5, 60).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], spread_by="id", how=how),
        skewed.join(lookup, "key", how),
    )


@pytest.mark.parametrize("hot", [0, None])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, lookup, hot):
    with spark_settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(
            skewed.replace(0, hot, "key"), lookup, ["key"], spread_by="id", how="left"
        )
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == hot
            ).values()
        )
        < 500
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_stream_static_join_supports_large_lookup(spark, skewed, lookup, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), {"key": "bigint", "id": "bigint"})
    topic.publish(skewed)
    joined_df = join_lookup(topic.subscribe(spark), lookup, ["key"], spread_by="id")
    assert_same_rows(
        append_to_table(joined_df, str(tmp_path), "joined").run(),
        skewed.join(lookup, "key"),
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert Lookup(spark.range(100)).fits_broadcast
    assert not Lookup(
        spark.range(1).select(repeat(lit("x"), 10_000).alias("text"))
    ).fits_broadcast
    assert not Lookup(
        spark.range(1).select(array_repeat(lit(0.0), 2_000).alias("vector"))
    ).fits_broadcast


def test_shards_have_bounded_size_and_receive_all_matching_lookup_rows(skewed, lookup):
    def count_rows(shard_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(shard_table)], "partners": [len(lookup_table)]})

    df = skewed.filter("key < 60")
    schema = "rows bigint, partners bigint"
    shards = apply_in_shards(
        df,
        lookup.union(lookup),
        "key",
        count_rows,
        schema,
        spread_by="id",
        shard_rows=100,
    ).collect()
    assert sum(shard.rows for shard in shards) == df.count()
    assert max(shard.rows for shard in shards) < 150
    assert {shard.partners for shard in shards} == {2}


def test_running_totals_match_window_aggregation(spark, skewed):
    df = skewed.dropna()
    key_window = Window.partitionBy("key")
    with spark_settings(spark, NO_COALESCE_CONF):
        totals_df = add_running_totals(df, [desc("id")], {"sum": col("id")}, ["key"])
    expected_df = df.select(
        "*",
        F.sum("id").over(key_window.orderBy(desc("id"))),
        F.sum("id").over(key_window),
    )
    assert_same_rows(totals_df.select("key", "id", "sum", "sum_total"), expected_df)


def test_row_index_is_contiguous(spark, skewed):
    with spark_settings(spark, NO_COALESCE_CONF):
        assert (
            add_row_index(skewed, [desc("id")], "number")
            .filter("number + id = 2999")
            .count()
            == 3_000
        )


def test_union_by_name_fills_missing_columns_and_widens_types(spark):
    union_df = union_by_name(
        [spark.sql("SELECT 1 AS a, 'x' AS b"), spark.sql("SELECT true AS c, 0.5d AS a")]
    )
    assert collect_rows(union_df) == [(1.0, "x", None), (0.5, None, True)]
