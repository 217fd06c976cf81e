"""Exact substring deduplication across documents, using suffix arrays (Lee et al., 2022)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from flowlantern.llm.arrays import (
    as_lists,
    counts_to_offsets,
    run_start_mask,
    from_binaries,
    counts_to_run_ids,
)
from flowlantern.llm.documents import (
    text_bytes,
    temp_column_name,
    join_document_results,
)
from flowlantern.llm.induced_sorting import sorted_suffixes
from flowlantern.llm.shared_passages import find_shared_passages
from flowlantern.llm.spilling import PriorityQueue, SpillConfig, SpillableArray
from flowlantern.sources import files
from flowlantern.workspace import IntermediateTables

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Appended to each passage in a shard, so a run of one repeated byte is never longer than a passage.
_SEPARATOR = b"\xff"


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    length: int = 50,
    shard_bytes: int = 2**22,
    memory_bytes: int = 2**23,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are read as UTF-8, and substrings never cross document boundaries. Matching runs on the original input, so
    overlapping matches count. Duplicates within a document, or among rows that share an id, are kept. Null ids sort
    last.

    Adds ``n_bytes`` (the original size), ``n_removed``, ``removed_spans`` (the maximal ``[start, end)`` ranges of
    removed bytes) and ``kept``. ``kept`` is binary because a removal can split a character; it is empty for null text.

    Each task builds a suffix array over about ``shard_bytes``. Each of its arrays and queues spills to shared storage
    above ``memory_bytes``, so a shard may be far larger than memory. Neither setting affects the result.
    """
    if length < 1:
        raise ValueError("a string has at least one byte")
    intermediates = IntermediateTables(docs.sparkSession, "substring-dedup")
    spill = SpillConfig(
        files.qualify_path(docs.sparkSession, intermediates.folder), memory_bytes
    )
    passages = find_shared_passages(docs, intermediates, length)
    occurrences = passages.withColumns(
        {
            "passage": unhex(
                md5(concat(format_string("%016x", "group").cast("binary"), "content"))
            ),
            "order": coalesce("document.doc_id", lit(2**63 - 1)),
        }
    )
    deduped = occurrences.groupBy("group", "passage", "content").agg(
        F.min("order").alias("earliest")
    )
    # A passage that is the only one in its group can match nothing but its own exact duplicates.
    deduped = intermediates.store(
        deduped.withColumn("alone", count("*").over(Window.partitionBy("group")) == 1)
    )
    candidates = deduped.filter(~col("alone"))
    num_shards = math.ceil(
        (candidates.agg(F.sum(F.length("content"))).first()[0] or 1) / shard_bytes
    )
    duplicates = intermediates.store(
        candidates.repartition(num_shards, "group")
        .sortWithinPartitions("earliest")
        .select(
            "passage", "earliest", concat("content", lit(_SEPARATOR)).alias("content")
        )
        .mapInArrow(
            lambda shard: _find_duplicate_spans(shard, length, spill),
            f"passage binary, earliest bigint, spans {_SPANS_TYPE}",
        )
    )
    passage_spans = duplicates.unionByName(
        deduped.filter("alone").select("passage", "earliest"), allowMissingColumns=True
    )
    full_span = array(struct(lit(0), F.length("content"))).cast(_SPANS_TYPE)
    spans = (
        occurrences.select(
            "document",
            "passage",
            "order",
            col("start").alias("offset"),
            full_span.alias("whole"),
        )
        .join(passage_spans, "passage")
        .select(
            "document", "offset", inline(expr("if(order > earliest, whole, spans)"))
        )
        .selectExpr("document", "offset + start AS start", "offset + end AS end")
    )
    removed_spans = intermediates.store(_merged(spans))
    intermediates.release(passages, deduped, duplicates)
    content_col = temp_column_name()

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            content_col: text_bytes(),
            "removed_spans": coalesce(result["spans"], array().cast(_SPANS_TYPE)),
        }

    joined = join_document_results(docs, removed_spans, build_columns)
    return joined.withColumns(
        _remove_spans(col(content_col), col("removed_spans"))
    ).drop(content_col)


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's spans that also occur in an earlier passage. The shard must be sorted by ``earliest``."""
    metadata_batches = []

    def iter_contents() -> Iterator[np.ndarray]:
        for batch in batches:
            metadata = batch.set_column(2, "size", pc.binary_length(batch["content"]))
            # Copy the metadata so the batch's text buffer can be freed.
            metadata_batches.append(metadata.take(np.arange(len(batch))))
            yield from_binaries(batch["content"], np.uint8)[0]

    text = SpillableArray(spill, iter_contents(), np.uint8)
    if not text.size:
        return
    passages = pa.concat_batches(metadata_batches)
    offsets = counts_to_offsets(passages["size"].to_numpy())
    earliest = passages["earliest"].to_numpy()
    # A substring is a duplicate if it also occurs before the first passage with the same earliest document.
    cutoffs = offsets[np.searchsorted(earliest, earliest)]
    runs = [np.empty((2, 0), np.int64)]
    for positions, first_positions in _find_first_occurrences(
        text, offsets, length, spill
    ).drain():
        duplicates = positions[
            first_positions < cutoffs[np.searchsorted(offsets, positions, "right") - 1]
        ]
        is_run_start = run_start_mask(duplicates - np.arange(len(duplicates)))
        runs.append(
            np.stack(
                [
                    duplicates[is_run_start],
                    duplicates[np.roll(is_run_start, -1)] + length,
                ]
            )
        )
    text.close()
    spans = np.concatenate(runs, axis=1)
    span_offsets = np.searchsorted(spans[0], offsets)
    spans = pa.StructArray.from_arrays(
        list(spans - offsets[counts_to_run_ids(np.diff(span_offsets))]),
        ["start", "end"],
    )
    yield passages.set_column(2, "spans", as_lists(spans, span_offsets))


def _find_first_occurrences(
    text: SpillableArray, offsets: np.ndarray, length: int, spill: SpillConfig
) -> PriorityQueue:
    """Return a queue of (position, first position) for each in-passage substring that occurs earlier in the shard.

    Equal substrings form a suffix array interval whose longest common prefix (LCP) is at least ``length``. An interval
    may span any number of batches, so its members are buffered in a spillable array until its minimum position is known.
    """
    boundary_minima: dict[int, int] = {}

    def iter_interval_members() -> Iterator[np.ndarray]:
        last_interval = 0
        for positions, lcp in sorted_suffixes(text, length, spill):
            intervals = last_interval + np.cumsum(lcp < length)
            in_passage = (
                positions + length
                < offsets[np.searchsorted(offsets, positions, "right")]
            )
            last_interval = intervals[-1]
            intervals = intervals[in_passage]
            positions = positions[in_passage]
            if len(positions):
                interval_starts = np.flatnonzero(run_start_mask(intervals))
                minima = np.minimum.reduceat(positions, interval_starts)
                # The first and last intervals may extend into other batches, so mark them with their negated ids.
                for interval_id, position in zip(
                    intervals[[0, -1]].tolist(), minima[[0, -1]].tolist(), strict=True
                ):
                    boundary_minima[interval_id] = min(
                        boundary_minima.get(interval_id, position), position
                    )
                minima[[0, -1]] = -intervals[[0, -1]]
                first_positions = np.repeat(
                    minima, np.diff(interval_starts, append=len(positions))
                )
                yield (first_positions << 32 | positions)[first_positions < positions]

    buffered = SpillableArray(spill, iter_interval_members(), np.int64)
    queue = PriorityQueue(spill)
    interval_ids, minima = (
        np.array(list(boundary_minima.items()), np.int64).reshape(-1, 2).T
    )
    for page in buffered.pages():
        first_positions = page >> 32
        first_positions[page < 0] = minima[
            np.searchsorted(interval_ids, -first_positions[page < 0])
        ]
        queue.push(page & 0xFFFFFFFF, first_positions)
    buffered.close()
    return queue


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("document", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> dict[str, Column]:
    size = F.length(content).cast("long")
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], size)

    def slice_content(start: Column, end: Column) -> Column:
        return content.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    # array_join only accepts strings. Casting to string and back preserves arbitrary bytes.
    remaining = array_join(zip_with(starts, ends, slice_content), "").cast("binary")
    num_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return {"n_bytes": size, "n_removed": num_removed, "kept": remaining}
