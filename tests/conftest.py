"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowlantern.operators import joins
from flowlantern.session import build_session
from flowlantern.sources.tables import Tables
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session that allows two attempts per task, to mimic retries on a cluster."""
    local_conf = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to the smallest test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def folder() -> str:
    """Return the path to a dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the tables in ``folder`` with edge-case rows and hot keys added, shuffled and split into three files each."""
    return write_edge_case_tables(Path(folder), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(small_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with the catalog, headers and models, but no lines, flows, messages or points."""
    return write_empty_tables(Path(small_folder), tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(spark: SparkSession, folder: str) -> Tables:
    """Return the source tables in ``folder``."""
    return Tables(spark, folder)


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasts and lower the salting threshold so small tables exercise the large-table join paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
