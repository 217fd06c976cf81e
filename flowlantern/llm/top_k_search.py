"""Exact top-k search by integer inner product, using one M-tree per shard of vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from flowlantern.llm.arrays import as_lists, counts_to_run_ids, positions_within_runs
from flowlantern.llm.m_tree import Entries, MTree, bulk_load
from flowlantern.session import SHUFFLE_PARTITIONS
from flowlantern.workspace import IntermediateTables

# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
_ENTRY_SCHEMA = "shard bigint, page bigint, vec_id bigint, vector array<bigint>, to_parent double, radius double, child bigint"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, where each component ``x`` of ``embedding`` becomes ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, a component is null or not finite, or the scaled vector's norm is
    large enough (2**31 or more) that scores could overflow.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    norm_in_range = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & norm_in_range)
    return valid_rows.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: the materialized page ``entries`` of all trees, and the number of ``shards``."""

    entries: DataFrame
    shards: int


def build_index(
    vectors: DataFrame, *, shard_rows: int = 16_384, page_size: int = 128
) -> VectorIndex:
    """Index the output of ``quantise``. Rows are sharded pseudo-randomly, so duplicates spread across all shards."""
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        dim = _max_dimension(shard)
        entries = bulk_load(
            shard["vec_id"].to_numpy(), _to_matrix(shard, dim), page_size
        )
        count = len(entries.page)
        vector_lists = as_lists(entries.vector.ravel(), dim * np.arange(count + 1))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], count),
                **entries._replace(vector=vector_lists)._asdict(),
            }
        )

    intermediates = IntermediateTables(vectors.sparkSession, "vector-index")
    # A surrogate key distinguishes rows with duplicate ids. Materialize it so that retries assign the same shards.
    numbered = intermediates.store(
        vectors.select(
            "vec_id", "vector", monotonically_increasing_id().alias("number")
        )
    )
    num_shards = max(1, math.ceil(numbered.count() / shard_rows))
    sharded = numbered.withColumn("shard", pmod(xxhash64("number"), lit(num_shards)))
    entries = intermediates.store(
        sharded.groupBy("shard").applyInArrow(build_tree, _ENTRY_SCHEMA)
    )
    intermediates.release(numbered)
    return VectorIndex(entries, num_shards)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, *, block_rows: int = 1024
) -> DataFrame:
    """Return the top ``k`` matches per query (``vec_id``, ``vector``) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ``vec_id``, and rows with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate indexed rows are separate candidates. Identical queries are deduplicated, while different
    vectors with the same id are ranked separately. Each task searches one shard for about ``block_rows`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
        query_idx, matches = [], []
        if len(entries) and len(block):
            entries, dim = entries.sort_by("page"), max(
                _max_dimension(entries), _max_dimension(block)
            )
            columns = {
                name: entries[name].to_numpy()
                for name in Entries._fields
                if name != "vector"
            }
            tree = MTree(Entries(vector=_to_matrix(entries, dim), **columns))
            for row, top_k in enumerate(
                tree.search(_to_matrix(block, dim), k, block["query_id"].to_pylist())
            ):
                query_idx += [row] * len(top_k)
                matches += top_k
        scores, ids = np.array(matches, np.int64).reshape(-1, 2).T
        query_keys = block.select(["query_id", "query"]).take(
            np.array(query_idx, np.int64)
        )
        return query_keys.append_column("vec_id", pa.array(ids)).append_column(
            "score", pa.array(scores)
        )

    spark = queries.sparkSession
    unique_queries = IntermediateTables(spark, "queries").store(
        queries.select(col("vec_id").alias("query_id"), "vector").distinct()
    )
    num_blocks = max(1, math.ceil(unique_queries.count() / block_rows))
    unique_queries = unique_queries.withColumn("query", xxhash64("query_id", "vector"))
    cogroup_inputs = (
        index.entries.withColumn("block", _explode_range(num_blocks)),
        unique_queries.withColumn("block", pmod("query", lit(num_blocks))).withColumn(
            "shard", _explode_range(index.shards)
        ),
    )
    num_partitions = min(
        num_blocks * index.shards, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    index_groups, query_groups = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in cogroup_inputs
    )
    schema = "query_id bigint, query bigint, vec_id bigint, score bigint"
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(search_shard, schema)
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _max_dimension(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py()


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[counts_to_run_ids(lengths), positions_within_runs(lengths)] = (
        pc.list_flatten(table["vector"]).to_numpy()
    )
    return matrix
