"""Tests that each named query returns the same rows as its reference SQL, where one exists."""

from __future__ import annotations

import importlib

import pytest

from flowlantern.plans import named_queries
from tests.comparing import assert_matches_sql

QUERIES = named_queries()


def get_query_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling `_sql` module, or None if there is none."""
    try:
        return getattr(
            importlib.import_module(f"{QUERIES[name].__module__}_sql"),
            name.upper(),
            None,
        )
    except ModuleNotFoundError:
        return None


QUERY_NAMES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_on_edge_case_rows(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_query_sql(name), odd_folder
    )


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), get_query_sql(name), empty_folder
    )


@pytest.mark.parametrize(
    "name",
    [
        "stratified_split",
        "feature_bin_edges",
        "minority_neighbours",
        "smote_balance",
        "publish_flow_messages",
        "publish_attack_alerts",
        "stream_rate_percentiles",
        "export_metric_lines",
    ],
)
def test_query_without_sql_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
