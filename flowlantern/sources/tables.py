"""Access to the monitor's tables, each stored as ``<name>.parquet``: a single file or a directory of part files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowlantern.catalog import Catalog, Feature, get_feature_columns
from flowlantern.models.classifier import Classifier, ModelNotFoundError
from flowlantern.models.saved_forest import (
    NODE_TYPES,
    SCALER_TYPES,
    SavedForest,
    load_forest,
    load_forests,
)
from flowlantern.models.training import TrainedForest
from flowlantern.operators.captures import Captures
from flowlantern.schema import (
    ALERT_MESSAGE_TYPES,
    FLOW_MESSAGE_TYPES,
    METRIC_POINT_TYPES,
    to_ddl,
)
from flowlantern.session import apply_defaults
from flowlantern.sources import files
from flowlantern.sources.topics import build_file_stream_reader

SERVED_MODEL, LEGACY_MODEL = "served", "legacy"

# labeled_flows is intentionally omitted: with an explicit schema, missing features would silently be read as null.
_TABLE_SCHEMAS = {
    "feature_catalog": {
        "feature_index": "int",
        "column_name": "string",
        "canonical_name": "string",
        "aliases": "array<string>",
    },
    "capture_files": {
        "capture_id": "bigint",
        "file_path": "string",
        "delivered_at": "timestamp",
        "header_line": "string",
    },
    "capture_lines": {
        "line_id": "bigint",
        "capture_id": "bigint",
        "line_text": "string",
    },
    "flow_messages": FLOW_MESSAGE_TYPES,
    "metric_points": METRIC_POINT_TYPES,
    "alert_messages": ALERT_MESSAGE_TYPES,
    "model_scalers": SCALER_TYPES,
    "forest_nodes": NODE_TYPES,
}


class Tables:
    """Batch and streaming reader for the tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return a table's path."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        reader = (
            self.spark.read.schema(to_ddl(_TABLE_SCHEMAS[table_name]))
            if table_name in _TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        path = self.path(table_name)
        if files.is_file(self.spark, path):
            # Spark's file stream source accepts a directory or glob pattern, but not a single file.
            path = f"{self.folder}/{{{table_name}.parquet}}"
        return build_file_stream_reader(self.spark, _TABLE_SCHEMAS[table_name]).parquet(
            path
        )

    @cached_property
    def flows(self) -> DataFrame:
        """The labeled flows."""
        return self.read("labeled_flows")

    @cached_property
    def catalog(self) -> Catalog:
        """The feature catalog, in model input order."""
        rows = sorted(self.read("feature_catalog").collect())
        return tuple(
            Feature(row.column_name, row.canonical_name, tuple(row.aliases))
            for row in rows
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The catalog's feature columns."""
        return get_feature_columns(self.catalog)

    @cached_property
    def captures(self) -> Captures:
        """The raw captures."""
        return Captures(
            self.read("capture_files"), self.read("capture_lines"), self.catalog
        )

    def forest(self, model_name: str = SERVED_MODEL) -> SavedForest:
        """Load a saved model, defaulting to the served model."""
        if not files.exists(self.spark, self.path("forest_nodes")):
            raise ModelNotFoundError(f"there are no saved models in {self.folder}")
        return load_forest(
            self.read("forest_nodes"), self.read("model_scalers"), model_name
        )

    def forests(self) -> list[SavedForest]:
        """Load all saved models."""
        return load_forests(self.read("forest_nodes"), self.read("model_scalers"))


def load_classifier(spark: SparkSession, model_uri: str) -> Classifier:
    """Load a model from ``tables_dir#model_name``, or a saved MLlib pipeline if the URI contains no ``#``."""
    tables_dir, separator, model_name = model_uri.rpartition("#")
    return (
        Tables(spark, tables_dir).forest(model_name)
        if separator
        else TrainedForest.load(spark, model_uri)
    )
