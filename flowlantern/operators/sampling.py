"""Deterministic sampling, splitting and row selection by id, independent of row order and file layout."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, when, xxhash64

from flowlantern.functions.hashing import SEED, digest, hash_to_long, hash_to_percentile
from flowlantern.operators.joins import join_lookup
from flowlantern.operators.profiling import class_sizes
from flowlantern.workspace import checkpoint_dataframe

TRAIN, TEST = "train", "test"

# Number of leading hash bits used in each successive pass of the rank search.
_PREFIX_BITS = (12, 24, 36, 48, 60, 64)


def sample(
    df: DataFrame, percent: int = 10, key: str = "flow_id", seed: int = SEED
) -> DataFrame:
    """Sample about ``percent`` percent of rows by key hash. New rows never affect the selection of existing ones."""
    return df.filter(hash_to_percentile("sample", key, seed) < percent)


def random_split(
    df: DataFrame, test_percent: int = 20, key: str = "flow_id", seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column assigning about ``test_percent`` percent of rows to test, without stratification."""
    is_test = hash_to_percentile("split", key, seed) >= 100 - test_percent
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to the ``split`` column."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def allocate_holdout_quotas(
    sizes: Mapping[float, int], test_percent: int = 20
) -> dict[float, int]:
    """Allocate test rows in proportion to class size using the largest remainder method."""
    total = max(sum(sizes.values()), 1)
    test_size = -(-sum(sizes.values()) * test_percent // 100)
    quotas = {label: test_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_percent: int = 20, key: str = "flow_id", seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column with an exact test quota per class, and record the quota in ``class_test_rows``."""
    quotas = allocate_holdout_quotas(class_sizes(df), test_percent)
    bucket = _assign_stratified_bucket(
        df,
        {label: [quota] for label, quota in quotas.items()},
        hash_to_long("stratify", key, seed),
    )
    quota = coalesce(
        *(when(col("target") == label, quota) for label, quota in quotas.items())
    )
    return df.withColumns(
        {
            "split": when(bucket == 0, TEST).otherwise(TRAIN),
            "class_test_rows": quota.cast("long"),
        }
    )


def assign_stratified_folds(
    df: DataFrame, num_folds: int = 5, key: str = "flow_id", seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column that splits each class evenly; the first folds each get one remainder row."""
    boundary_ranks = {
        label: list(
            accumulate(
                size // num_folds + (fold < size % num_folds)
                for fold in range(num_folds - 1)
            )
        )
        for label, size in class_sizes(df).items()
    }
    return df.withColumn(
        "fold",
        _assign_stratified_bucket(df, boundary_ranks, hash_to_long("fold", key, seed)),
    )


def _assign_stratified_bucket(
    df: DataFrame, boundary_ranks: Mapping[float, Sequence[int]], row_hash: Column
) -> Column:
    """Return each row's zero-based bucket, with its class ordered by hash and split after each boundary rank."""
    thresholds = _find_rank_thresholds(
        df,
        {
            (label, rank)
            for label in boundary_ranks
            for rank in boundary_ranks[label]
            if rank
        },
        row_hash,
    )
    exceeds_threshold = [
        (
            (col("target") == label)
            & (row_hash > thresholds[label, rank] if rank else lit(True))
        ).cast("int")
        for label in boundary_ranks
        for rank in boundary_ranks[label]
    ]
    return sum(exceeds_threshold, lit(0))


@dataclass(frozen=True)
class _RankSearch:
    """State of a search for a class's ``rank``-th smallest hash between ``low`` and ``high``, inclusive."""

    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1


def _find_rank_thresholds(
    df: DataFrame, ranks: set[tuple[float, int]], row_hash: Column
) -> dict[tuple[float, int], int]:
    """For each (class, rank), find a threshold with exactly ``rank`` of the class's hashes at or below it.

    Ranking by sorting would shuffle every row, so this uses radix selection. Each pass builds a histogram
    of up to 4,096 buckets per candidate range and narrows the search to one bucket, so a trillion rows take
    four passes over two columns.
    """
    searches = {(label, rank): _RankSearch(rank) for label, rank in ranks}
    thresholds = {}
    for bits in _PREFIX_BITS:
        if not searches:
            break
        shift = 64 - bits
        range_filters = [
            (col("target") == label) & row_hash.between(search.low, search.high)
            for (label, _), search in searches.items()
        ]
        histogram = sorted(
            df.filter(reduce(or_, range_filters))
            .groupBy("target", shiftright(row_hash, shift))
            .count()
            .collect()
        )
        for search_key in list(searches):
            search = searches.pop(search_key)
            rank = search.rank
            for label, prefix, count in histogram:
                low = prefix << shift
                high = ((prefix + 1) << shift) - 1
                if label != search_key[0] or not search.low <= low <= search.high:
                    continue
                if rank == count:
                    thresholds[search_key] = high
                elif 0 < rank < count:
                    searches[search_key] = _RankSearch(rank, low, high)
                rank -= count
    if searches:
        raise ValueError("rows cannot be dealt exactly unless their keys are unique")
    return thresholds


def head_per_file(flows: DataFrame, count: int = 10_000) -> DataFrame:
    """Return the ``count`` flows with the lowest ids per source file, numbered from 1 in ``row_no``.

    To avoid sorting a whole file, its ids are hashed into ``2 * count`` buckets. The ``count``-th smallest
    bucket minimum is an upper bound that keeps all required flows and few others.
    """
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("flow_id")
    )
    bounds = (
        flows.groupBy("source_file", pmod(xxhash64("flow_id"), lit(2 * count)))
        .agg(F.min("flow_id").alias("flow_id"))
        .withColumn("row_no", row_number)
        .filter(col("row_no") == count)
        .select("source_file", col("flow_id").alias("_bound"))
    )
    return (
        join_lookup(flows, bounds, ["source_file"], spread_by="flow_id", how="left")
        .filter(col("flow_id") <= coalesce("_bound", "flow_id"))
        .drop("_bound")
        .withColumn("row_no", row_number)
        .filter(col("row_no") <= count)
    )


def take_shuffled_rows(
    df: DataFrame, count: int = 50_000, key: str = "flow_id", seed: int = SEED
) -> DataFrame:
    """Return the first ``count`` rows in a deterministic pseudorandom order, numbered from 1 in ``shuffle_no``.

    Digests are uniformly distributed, so prefiltering on an estimated cutoff leaves only about ``count`` rows
    to sort. If too few rows remain, the cutoff is doubled.
    """
    candidates = df.withColumn("_digest", digest("shuffle", key, seed))
    fraction = (count + 6 * math.sqrt(count)) / max(df.count(), 1)
    while fraction < 1:
        filtered = checkpoint_dataframe(
            candidates.filter(col("_digest") < f"{int(fraction * 16**16):016x}")
        )
        if filtered.count() >= count:
            candidates = filtered
            break
        fraction *= 2
    row_number = F.row_number().over(Window.orderBy("_digest", key))
    return (
        candidates.orderBy("_digest", key)
        .limit(count)
        .withColumn("shuffle_no", row_number)
        .drop("_digest")
    )
