"""Named queries over a folder of tables, each a function of ``(spark, folder)``.

Queries that write data use a temporary work folder scoped to the Spark application; the jobs in
``flowlantern.jobs`` and ``flowlantern.streaming`` run the same logic with persistent outputs. Each query
module has a matching ``*_sql`` module of DuckDB reference queries, which the tests use to verify results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlantern.plans import (
    alerts,
    captures,
    dashboard,
    features,
    flows,
    messages,
    scoring,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (captures, flows, features, scoring, messages, alerts, dashboard)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "folder"]
        and not name.startswith("_")
    }
