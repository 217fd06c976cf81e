"""Line-level deduplication that keeps the first occurrence of each repeated run. No Python runs on the executors.

Each line that occurs more than once is assigned an id. A repeated run cannot contain a unique line, so the corpus
splits into *segments* of consecutive ids, keyed by the ``stretch`` column. Identical segments are deduplicated before
building a suffix array, in which every repeated run appears as a longest common prefix (LCP) interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    dense_rank,
    expr,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flowlantern.functions.hashing import fingerprint
from flowlantern.llm.documents import (
    document_key,
    temp_column_name,
    join_document_results,
    with_group_aggregates,
)
from flowlantern.llm.line_suffixes import build_suffix_array, with_ordered_id
from flowlantern.operators.joins import join_lookup
from flowlantern.operators.relational import add_running_totals
from flowlantern.workspace import IntermediateTables

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_chars: int = 20,
    boilerplate_from: int | None = None,
) -> DataFrame:
    """Remove runs of lines from ``text`` that also occur under a smaller id or start earlier in the same document.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, so a short line such as a
    closing brace is only removed as part of a longer run. Lines are split on line feeds and trimmed for comparison.
    Blank lines neither count towards a run nor break it, and are removed if they fall inside one.

    If ``boilerplate_from`` is set, a run of any length also qualifies when each of its lines occurs in at least that
    many documents. This suits prose, but would strip closing braces from source code.

    Adds ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_runs``, the zero-based ``first`` and ``last``
    line of each maximal removed run. Null text stays null, and both null and empty text have zero lines. Identical
    rows are treated as a single document, not as duplicates of each other.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    tables = IntermediateTables(docs.sparkSession, "line-dedup")
    segments = _find_duplicate_segments(
        docs, tables, 0 if boilerplate_from is None else min_chars
    )
    is_original = col("stretch") == col("original")
    repeated_runs = _find_repeated_runs(
        build_suffix_array(segments.filter(is_original), tables), tables, min_lines
    )
    full_run = array(struct(lit(0).alias("place"), size("symbols").alias("depth")))
    # A short duplicate segment may not qualify as a whole even though one of its sub-runs does.
    sub_runs = expr(
        "flatten(transform(lines, (line, place) -> transform("
        "sequence(1, size(lines) - place), depth -> named_struct('place', place, 'depth', depth))))"
    )
    runs = (
        when(is_original, col("runs"))
        .when(size("lines") < min_lines, sub_runs)
        .otherwise(full_run)
    )
    char_count = aggregate(
        "run.width", lit(0).cast("long"), lambda acc, width: acc + width
    )
    is_boilerplate = (
        lit(False)
        if boilerplate_from is None
        else array_min("run.holders") >= boilerplate_from
    )
    removed_lines = tables.store(
        segments.join(repeated_runs, "stretch", "left")
        .withColumn("runs", runs)
        .selectExpr(
            "document",
            "explode(transform(runs, run -> slice(lines, run.place + 1, run.depth))) AS run",
        )
        .filter((size("run") >= min_lines) | (char_count >= min_chars) | is_boilerplate)
        .groupBy("document")
        .agg(
            flatten(
                collect_list(sequence(array_min("run.number"), array_max("run.number")))
            ).alias("all")
        )
        .select("document", sort_array(array_distinct("all")).alias("numbers"))
    )
    tables.release_all_but(removed_lines)
    lines_col = temp_column_name()
    removed_col = temp_column_name()

    def build_temp_columns(result: Column) -> dict[str, Column]:
        return {
            lines_col: split("text", "\n"),
            removed_col: coalesce(result["numbers"], array()),
        }

    return (
        join_document_results(docs, removed_lines, build_temp_columns)
        .withColumns(_remove_lines(col(lines_col), col(removed_col)))
        .drop(lines_col, removed_col)
    )


def _find_duplicate_segments(
    docs: DataFrame, tables: IntermediateTables, short_line_limit: int
) -> DataFrame:
    """Return the maximal runs of non-unique lines, with ``stretch`` ids assigned in corpus order.

    Each row has the ``document``, the ``number`` and ``width`` of its ``lines``, their ids as ``symbols``, and the id
    of the first identical segment as ``original``. Lines and segments are compared by 128-bit fingerprints.
    ``holders`` is the document frequency for lines shorter than ``short_line_limit``, and 0 for all other lines.
    """

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        return (
            fingerprint(line)
            .withField("number", line_number)
            .withField("width", length(line))
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    hashed = F.filter(
        transform(trimmed, fingerprint_line), lambda line: line["width"] > 0
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    lines = tables.store(
        keyed_docs.select("document", posexplode(hashed)).select(
            "document", "pos", "col.*"
        )
    )
    duplicates = lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    short_lines = lines.filter(col("width") < short_line_limit)
    doc_frequencies = short_lines.groupBy("high", "low").agg(
        count_distinct("document").alias("holders")
    )
    duplicates = duplicates.join(doc_frequencies, ["high", "low"], "left").fillna(
        0, ["holders"]
    )
    symbols = duplicates.sortWithinPartitions("high", "low").withColumn(
        "symbol", monotonically_increasing_id()
    )
    repeated_lines = join_lookup(lines, symbols, ["high", "low"], spread_by="document")
    gaps = col("pos") - dense_rank().over(Window.partitionBy("document").orderBy("pos"))
    segments = tables.store(
        repeated_lines.withColumn("gaps", gaps)
        .groupBy("document", "gaps")
        .agg(
            sort_array(
                collect_set(struct("number", "width", "symbol", "holders"))
            ).alias("lines")
        )
    )
    ordered = with_ordered_id(segments, ["document", "gaps"], "stretch").withColumn(
        "symbols", col("lines.symbol")
    )
    ordered = tables.store(
        ordered.withColumn("content", fingerprint("symbols")).select(
            *ordered.columns, "content.*"
        )
    )
    tables.release(lines, segments)
    aggregates = [F.min("stretch").alias("original")]
    return tables.store(
        with_group_aggregates(ordered, ["high", "low"], aggregates, spread_by="stretch")
    )


def _find_repeated_runs(
    suffixes: DataFrame, tables: IntermediateTables, max_depth: int
) -> DataFrame:
    """Return each segment's ``runs`` that also occur earlier, as an offset (``place``) and line count (``depth``).

    The occurrences of a run of ``depth`` lines form a suffix array interval where ``lcp >= depth``, and all but the
    earliest are duplicates. Intervals deeper than ``max_depth`` are nested in those at ``max_depth``, whose
    overlapping runs cover the longer ones, so the result covers the later occurrences of all maximal repeats.
    """
    starts = {
        f"interval_{depth}": (col("lcp") < depth).cast("long")
        for depth in range(1, max_depth + 1)
    }
    intervals = add_running_totals(suffixes, ["index"], starts).select(
        "stretch", "place", array(*starts).alias("in")
    )
    members = tables.store(intervals).select(
        "stretch", "place", posexplode("in").alias("step", "interval")
    )
    position = struct("stretch", "place")
    with_earliest = with_group_aggregates(
        members,
        ["interval", "step"],
        [F.min(position).alias("earliest")],
        spread_by="stretch",
    )
    run = struct("place", (col("step") + 1).alias("depth"))
    return (
        with_earliest.filter(position > col("earliest"))
        .groupBy("stretch")
        .agg(collect_list(run).alias("runs"))
    )


def _remove_lines(lines: Column, removed_indices: Column) -> dict[str, Column]:
    """Build the output columns from a document's ``lines`` and the sorted indices of the lines to remove."""
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get(lines, index)), "\n"
    )
    run_starts = array_except(
        removed_indices, transform(removed_indices, lambda index: index + 1)
    )
    run_ends = array_except(
        removed_indices, transform(removed_indices, lambda index: index - 1)
    )
    return {
        "text": when(size(removed_indices) > 0, deduplicated_text).otherwise(
            col("text")
        ),
        "n_lines": when(col("text") != "", size(lines)).otherwise(0).cast("long"),
        "n_removed_lines": size(removed_indices).cast("long"),
        "removed_runs": arrays_zip(run_starts.alias("first"), run_ends.alias("last")),
    }
