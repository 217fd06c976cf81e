"""Suffix array and longest common prefix (LCP) construction by prefix doubling, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zip_with,
)

from flowlantern.llm.documents import with_group_aggregates
from flowlantern.operators.relational import add_row_index, union_by_name
from flowlantern.workspace import IntermediateTables

_NO_RANK = -1


def with_ordered_id(df: DataFrame, keys: list[Column | str], id_col: str) -> DataFrame:
    """Add a non-consecutive id that increases with the unique ``keys`` and is stable across task retries."""
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(id_col, monotonically_increasing_id())
    )


def build_suffix_array(segments: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Sort the suffixes of all ``symbols`` arrays (non-negative integers), each keyed by a unique ``stretch``.

    Returns one row per ``stretch`` and ``place``, with the suffix's ``index`` in sorted order and ``lcp``, the length
    of its common prefix with the preceding suffix. Ties between equal suffixes are broken by ``stretch``.
    """
    ranked = _rank_by_prefix_doubling(segments, tables)
    ordered = tables.store(
        add_row_index(ranked, ["symbol", "ranks", "stretch"], "index")
    )
    suffixes = ordered.select("index", "stretch", "place").join(
        _compute_lcp(ordered, tables), "index", "left"
    )
    suffixes = tables.store(suffixes.fillna(0, "lcp"))
    tables.release(ordered)
    return suffixes


def _rank_by_prefix_doubling(
    segments: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Rank suffixes by their first 1, 2, 4, ... symbols until no rank group splits further.

    ``ranks`` holds a suffix's rank after each doubling, up to the suffix's length, and serves as its global sort key.
    A segment is excluded from further iterations once all its suffixes are exhausted, so later iterations are small.
    """
    segment_window = Window.partitionBy("stretch").orderBy("place")
    length = col("length")
    output_cols = ("stretch", "place", "symbol", "before", "length", "ranks")

    def store_with_next_rank(suffixes: DataFrame, span: int) -> DataFrame:
        return tables.store(
            suffixes.withColumn(
                "next", lead("rank", span, _NO_RANK).over(segment_window)
            )
        )

    exploded = segments.selectExpr(
        "stretch", "size(symbols) AS total", "posexplode(symbols) AS (place, symbol)"
    )
    initial_cols = {
        "before": lag("symbol").over(segment_window),
        "length": col("total") - col("place"),
        "rank": col("symbol"),
        "ranks": array("symbol"),
        "size": lit(0),
        "split": lit(True),
    }
    span, suffixes, completed = (
        1,
        store_with_next_rank(exploded.withColumns(initial_cols), 1),
        [],
    )
    while all(suffixes.agg(bool_or("split"), F.max(length) > span).first()):
        completed.append(suffixes.filter(col("total") < span).select(*output_cols))
        active = suffixes.filter(col("total") >= span).withColumnsRenamed(
            {"rank": "first", "size": "size_before"}
        )
        reranked = with_group_aggregates(
            active,
            ["first", "next"],
            [count("*").alias("size")],
            spread_by="stretch",
            finish=lambda pairs: with_ordered_id(pairs, ["first", "next"], "rank"),
        )
        updated_cols = {
            "ranks": when(length >= span, array_append("ranks", col("rank"))).otherwise(
                col("ranks")
            ),
            "split": (length >= span) & (col("size") != col("size_before")),
        }
        span *= 2
        suffixes = store_with_next_rank(
            reranked.withColumns(updated_cols).drop("first", "size_before"), span
        )
    return union_by_name([*completed, suffixes.select(*output_cols)])


def _compute_lcp(suffixes: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Return the non-zero ``lcp`` values by suffix array ``index``.

    Adjacent suffixes with equal ranks match in full. If both are preceded by the same symbol, their LCP is one less
    than that of the suffix starting one position earlier. Symbols are therefore compared only for the remaining pairs,
    whose irreducible LCP values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009), starting from the largest
    power of two at which their ranks match.
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"),
        struct("stretch", "place", "before", "ranks").alias("other"),
    )
    rank_matches = zip_with(
        "ranks", "other.ranks", lambda left, right: left.eqNullSafe(right).cast("int")
    )
    pairs = suffixes.join(previous, "index").select(
        "index",
        "stretch",
        "place",
        col("other").dropFields("before", "ranks").alias("other"),
        when(col("ranks") == col("other.ranks"), col("length")).alias("whole"),
        coalesce(col("before") == col("other.before"), lit(False)).alias("follows"),
        aggregate(rank_matches, lit(0), lambda acc, x: acc + x).alias("agreeing"),
    )
    pairs = tables.store(
        pairs.filter("agreeing > 0").withColumn(
            "at_least", expr("shiftleft(1, agreeing - 1)")
        )
    )
    probes = (
        pairs.filter(~col("follows") & col("whole").isNull())
        .withColumn("offset", explode(sequence("at_least", 2 * col("at_least") - 1)))
        .select("index", "offset", inline(array(struct("stretch", "place"), "other")))
        .withColumn("place", col("place") + col("offset"))
        .join(
            suffixes.select("stretch", "place", "symbol"), ["stretch", "place"], "left"
        )
    )
    differs = (count("symbol") < 2) | (F.min("symbol") != F.max("symbol"))
    mismatches = (
        probes.repartition("index")
        .groupBy("index", "offset")
        .agg(differs.alias("differs"))
        .filter("differs")
    )
    irreducible_lcp = mismatches.groupBy("index").agg(F.min("offset").alias("lcp"))
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match_end = last(col("place") + coalesce("whole", "lcp"), ignorenulls=True).over(
        running_window
    )
    return pairs.join(irreducible_lcp, "index", "left").select(
        "index", (match_end - col("place")).alias("lcp")
    )
