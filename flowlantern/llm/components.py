"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, least, when

from flowlantern.llm.documents import with_group_aggregates
from flowlantern.workspace import IntermediateTables


def connected_components(edges: DataFrame, steps: IntermediateTables) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (``node``, ``other``) to ``root``, the smallest node in its component.

    Converges in a few iterations even for long chains. Each is materialized, and no task collects a node's neighbours.
    """
    node, other = col("node"), col("other")
    oriented_edges = edges.select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    edges = steps.store(oriented_edges.filter(node != other).distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbor(_symmetrize_edges(edges)).filter(other > node)
        large_star = steps.store(
            large_star.select(other.alias("node"), least(node, "lowest").alias("other"))
        )
        src = when(other == col("lowest"), node).otherwise(other)
        small_star = steps.store(
            _with_min_neighbor(large_star)
            .select(src.alias("node"), col("lowest").alias("other"))
            .distinct()
        )
        steps.release(edges, large_star)
        edges = small_star
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("other").alias("lowest")], spread_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(other < node) AND count(*) > 1").alias("inner"))
    )
    return not degrees.agg(bool_or("inner")).first()[0]
