"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class. Classes that share a prefix signature are
candidates, but candidate pairs are never materialized. Instead, classes are partitioned into bounded-size chunks
that co-locate likely matches, and each class is replicated once per chunk that contains one of its candidates.
Each tile (a pair of chunks) is verified with a matrix product and emits only per-class match counts and a spanning
forest of the matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowlantern.llm.arrays import as_lists, counts_to_offsets, counts_to_run_ids
from flowlantern.llm.components import connected_components
from flowlantern.llm.documents import KEY_TYPE, document_key, with_group_aggregates
from flowlantern.llm.prefix_signatures import signatures
from flowlantern.llm.shingle_sets import build_shingle_sets
from flowlantern.operators.relational import top_n_per_key
from flowlantern.workspace import IntermediateTables

# Approximate maximum number of shingles and classes per chunk.
CHUNK_SHINGLES, CHUNK_CLASSES = 2**18, 512

_SHINGLES_AT_ONCE = 2048
_SIGNED_ROWS = 256


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Match documents with a Jaccard similarity of at least ``percent`` and group them into connected components.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingles are its distinct n-grams of
    ``words`` words, compared by 64-bit hash. A shorter text is a single shingle; null or blank text never matches.

    Returns one row per input row, with only ``document`` (its key), ``doc_id``, ``n_shingles``, ``n_links`` (the
    number of other rows it matches, including exact duplicates), ``component_id`` (the smallest id in its
    component) and ``is_first``, which is true for that one document in each component.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 1 to 100 percent"
        )
    steps = IntermediateTables(docs.sparkSession, "jaccard-join")
    shingle_sets = build_shingle_sets(docs, steps, words, percent)
    classes = steps.store(_compute_class_signatures(shingle_sets, percent))
    edges = steps.store(
        _verify_candidates(classes, _build_candidate_tiles(classes, steps), percent)
    )
    roots = connected_components(edges.select("node", "other"), steps)
    components = steps.store(
        classes.select("digest", "node", "copies")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    steps.release(classes, edges)
    joined = shingle_sets.select("document", "digest", "size").join(
        components, "digest", "left"
    )
    root = coalesce("root", "document")
    return joined.select(
        "document",
        "document.doc_id",
        col("size").alias("n_shingles"),
        root["doc_id"].alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
        (root == col("document")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row for the first document in each ``near_duplicates`` component, with its columns unchanged."""
    duplicate_keys = (
        near_duplicates(docs, **options)
        .filter(~col("is_first"))
        .select("document")
        .distinct()
    )
    keyed = docs.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = top_n_per_key(
        keyed, ["document"], [col("row").dropFields("text").cast("string")]
    )
    return deduplicated.join(duplicate_keys, "document", "anti").select("row.*")


def _compute_class_signatures(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per class that may have a match, with ``node`` (first document), ``signatures`` and ``anchor``.

    The anchor is the minimum hash in the more frequent half of the shingle set, which near-duplicates usually share.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(i, _SIGNED_ROWS)
            for batch in batches
            for i in range(0, len(batch), _SIGNED_ROWS)
        ):
            signature_arrays, anchors = [], []
            for size, shingles, levels in zip(
                rows["size"].to_pylist(), rows["shingles"], rows["levels"], strict=True
            ):
                shingles = shingles.values.to_numpy()
                levels = levels.values.to_numpy()
                row_signatures = list(
                    signatures(size, shingles.tolist(), levels.tolist(), percent)
                )
                signature_arrays.append(
                    np.array(row_signatures, np.int64).reshape(-1, 2)
                )
                anchors.append(shingles[levels >= levels[len(levels) // 2]].min())
            values, indexed = np.concatenate(signature_arrays).T
            entries = pa.StructArray.from_arrays(
                [values, indexed > 0], ["signature", "indexed"]
            )
            yield (
                rows.drop_columns(["levels"])
                .append_column(
                    "signatures",
                    as_lists(
                        entries, counts_to_offsets(list(map(len, signature_arrays)))
                    ),
                )
                .append_column("anchor", pa.array(anchors, pa.int64()))
            )

    shared_cols = [first(name).alias(name) for name in ("size", "shingles", "levels")]
    classes = shingle_sets.filter(F.size("levels") > 0).groupBy("digest")
    return classes.agg(
        F.min("document").alias("node"), count("*").alias("copies"), *shared_cols
    ).mapInArrow(
        add_signatures,
        f"digest binary, node {KEY_TYPE}, copies bigint, size bigint, shingles array<bigint>, "
        "signatures array<struct<signature: bigint, indexed: boolean>>, anchor bigint",
    )


def _build_candidate_tiles(classes: DataFrame, steps: IntermediateTables) -> DataFrame:
    """Return each class's ``digest``, ``chunk`` and ``partners`` (the chunks that contain its candidates)."""
    weight = greatest(col("size"), lit(CHUNK_SHINGLES // CHUNK_CLASSES))
    anchor_aggs = [ceil(F.sum(weight) / CHUNK_SHINGLES).alias("pieces")]
    with_chunk_counts = with_group_aggregates(
        classes.select("digest", "size", "anchor", "signatures"),
        ["anchor"],
        anchor_aggs,
        spread_by="digest",
    )
    chunk_id = xxhash64("anchor", pmod(xxhash64("digest"), "pieces"))
    postings = steps.store(
        with_chunk_counts.select("digest", chunk_id.alias("chunk"), "signatures")
    )
    signature_aggs = [
        count("*").alias("holders"),
        collect_set("chunk").alias("holding"),
        collect_set(when(col("indexed"), col("chunk"))).alias("indexing"),
    ]
    candidates = with_group_aggregates(
        postings.select("digest", "chunk", inline("signatures")),
        ["signature"],
        signature_aggs,
        spread_by="chunk",
        finish=lambda agg_df: agg_df.filter("holders > 1 AND size(indexing) > 0"),
    )
    partners = when(col("indexed"), col("holding")).otherwise(col("indexing"))
    tiles = candidates.groupBy("digest", "chunk").agg(
        flatten(collect_set(sort_array(partners))).alias("partners")
    )
    return tiles.select("digest", "chunk", array_distinct("partners").alias("partners"))


def _verify_candidates(classes: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return each matched ``node`` per tile, with its match count (``links``) and component root (``other``) there."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Sort by id so that most spanning forests are already star graphs.
        tile = tile.take(pc.sort_indices(pc.struct_field(tile["node"], "doc_id")))
        chunks, sizes, copies = (
            tile[name].to_numpy() for name in ("chunk", "size", "copies")
        )
        left, right = (
            np.flatnonzero(chunks == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlap = _count_intersections(tile["shingles"], left, right)
        left_idx, right_idx = np.nonzero(
            100 * overlap >= percent * (sizes[left, None] + sizes[right] - overlap)
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[left[left_idx], right[right_idx]] = adjacency[
            right[right_idx], left[left_idx]
        ] = True
        np.fill_diagonal(adjacency, False)
        matched_idx = np.flatnonzero(adjacency.any(1))
        nodes = tile["node"]
        match_counts = adjacency[matched_idx] @ copies
        roots = _find_component_roots(adjacency)[matched_idx]
        return pa.table(
            {
                "node": nodes.take(matched_idx),
                "other": nodes.take(roots),
                "links": match_counts,
            }
        )

    members = classes.select("digest", "node", "copies", "size", "shingles").join(
        tiles, "digest"
    )
    members = members.withColumn("partner", explode("partners")).drop(
        "partners", "digest"
    )
    members = members.withColumns(
        {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
    )
    return members.groupBy("low", "high").applyInArrow(
        verify_tile, f"node {KEY_TYPE}, other {KEY_TYPE}, links bigint"
    )


def _count_intersections(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shared shingles for every pair of a ``left`` set and a ``right`` set."""
    distinct, column = np.unique(pc.list_flatten(sets).to_numpy(), return_inverse=True)
    row = counts_to_run_ids(pc.list_value_length(sets).to_numpy())
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(distinct), _SHINGLES_AT_ONCE):
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_AT_ONCE, len(distinct) - start)), np.float32
        )
        in_block = (column >= start) & (column < start + _SHINGLES_AT_ONCE)
        incidence[row[in_block], column[in_block] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots
