"""Run independent Spark jobs concurrently to improve cluster utilization when the jobs are small."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def side_by_side(
    spark: SparkSession,
    *jobs: Callable[[], Result],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``jobs`` concurrently in the caller's job group and scheduler pool, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
