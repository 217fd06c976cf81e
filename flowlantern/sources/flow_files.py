"""Parquet flow files with one output per source. Numeric types may differ between files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    md5,
    posexplode,
    regexp_replace,
    replace,
    shiftrightunsigned,
    size,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from flowlantern.catalog import (
    CATALOG,
    FEATURES,
    Catalog,
    build_alias_map,
    get_feature_columns,
)
from flowlantern.functions.features import AS_DOUBLE, map_features, string_array
from flowlantern.operators.captures import LABEL_FIELD
from flowlantern.operators.joins import join_lookup
from flowlantern.schema import MissingColumnsError, to_ddl
from flowlantern.sources import files
from flowlantern.workspace import checkpoint_dataframe

OUTPUT = "output"

# Spark's Parquet reader widens these types to double, so files that differ only in these types can share a scan.
_TYPE_PROMOTIONS = dict.fromkeys(["tinyint", "smallint", "int", "float"], "double")
_PARQUET_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
_FOOTER_SCHEMA = "_file string, fields array<struct<name: string, type: string>>, blank array<string>, groups array<bigint>"
_ROWS_PER_TASK = 500_000


def build_output_name(name_col: str, identity: str | None = None) -> Column:
    """Build a directory name from ``name_col`` that is safe on any file system and unique per ``identity``."""
    sanitized_name = substring(regexp_replace(name_col, r"[^A-Za-z0-9._-]", "_"), 1, 80)
    hash_suffix = substring(md5(col(identity or name_col).cast("string")), 1, 16)
    return concat(sanitized_name, lit("-"), hash_suffix).alias(OUTPUT)


def generate_flow_id(
    source_col: str = "capture_id", offset_col: str = "line_id"
) -> Column:
    """Generate a flow ID from a hash of the source plus the row offset, so it is independent of other sources."""
    return (shiftrightunsigned(xxhash64(source_col), 2) + col(offset_col)).alias(
        "flow_id"
    )


def decode_uri_path(uri: Column | str) -> Column:
    """Decode a percent-encoded file path or name reported by Spark."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_flow_files(
    spark: SparkSession, root: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read all Parquet files under ``root``, aligning columns by name and casting features to double."""
    return map_features(
        _ParquetDataset(spark, root, {}).rows().drop("_file", "_row"),
        AS_DOUBLE,
        features,
    )


def read_flows(
    spark: SparkSession, root: str, catalog: Catalog = CATALOG, fill: bool = False
) -> DataFrame:
    """Read flows with ``FlowFiles.read``. Missing features raise an error, or are null if ``fill`` is set."""
    flow_files = FlowFiles(spark, root, catalog)
    if not fill and (
        invalid := flow_files.lacking(get_feature_columns(catalog)).first()
    ):
        raise MissingColumnsError(
            f"{invalid.file} lacks {len(invalid.lacks)} column(s): {', '.join(invalid.lacks)}"
        )
    return flow_files.read()


class FlowFiles:
    """A directory tree of flow files from this library or other tools. Columns may use any catalog alias."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog = CATALOG):
        self.features = get_feature_columns(catalog)
        self._tree = _ParquetDataset(
            spark, root, build_alias_map(catalog) | {LABEL_FIELD: "label"}
        )

    def lacking(self, required_cols: Sequence[str]) -> DataFrame:
        """Return each ``file`` that contains flows but is missing required columns, which are listed in ``lacks``."""
        return self._lacking(required_cols).select(
            decode_uri_path("_file").alias("file"), "lacks"
        )

    def read(self, required_cols: Sequence[str] = ()) -> DataFrame:
        """Read flows for profiling, training and publishing, skipping files missing any of ``required_cols``.

        Cleaned rows derive ``flow_id`` from their capture and line number, so IDs are stable across cleaning runs,
        and use the capture's delivery time as ``event_time``. For other flows, missing columns default to an ID based
        on the file path, the file name as ``source_file``, and a null ``event_time`` and ``label``.
        """
        df = self._tree.rows()
        if required_cols:
            df = join_lookup(
                df,
                self._lacking(required_cols).select("_file"),
                ["_file"],
                spread_by="_row",
                how="anti",
            )
        is_cleaned = {"capture_id", "line_id"} <= set(df.columns)
        defaults = {
            "flow_id": (
                generate_flow_id() if is_cleaned else generate_flow_id("_file", "_row")
            ),
            "source_file": regexp_replace(
                decode_uri_path(substring_index("_file", "/", -1)), r"\.parquet\z", ""
            ),
            "event_time": (
                col("delivered_at")
                if "delivered_at" in df.columns
                else lit(None).cast("timestamp")
            ),
            "label": lit(None).cast("string"),
            **dict.fromkeys(self.features, lit(None)),
        }
        flows_df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        # Cleaned output uses a placeholder row with a null line_id for a capture with no remaining rows.
        flows_df = (
            flows_df.where(col("line_id").isNotNull()) if is_cleaned else flows_df
        )
        return map_features(flows_df.drop("_file", "_row"), AS_DOUBLE, self.features)

    def _lacking(self, required_cols: Sequence[str]) -> DataFrame:
        """Find missing columns per file. Cleaning keeps no null cells, so its all-null columns count as missing."""
        file_cols = col("fields.name")
        null_cols = col("blank")
        present_cols = when(
            array_contains(file_cols, "line_id"), array_except(file_cols, null_cols)
        ).otherwise(file_cols)
        normalized_cols = transform(present_cols, self._tree.renamed)
        nonempty_files_df = self._tree.footers.where(
            ~array_contains(null_cols, "line_id") & (array_max("groups") > 0)
        )
        missing_cols = array_except(string_array(required_cols), normalized_cols).alias(
            "lacks"
        )
        return nonempty_files_df.select("_file", missing_cols).where(size("lacks") > 0)


class _ParquetDataset:
    """The Parquet files under a root. Executors read the footers, and only the distinct columns are collected."""

    def __init__(self, spark: SparkSession, root: str, renames: Mapping[str, str]):
        self._spark = spark
        self._root = root
        self._renames = renames

    @cached_property
    def footers(self) -> DataFrame:
        """Per-file metadata: schema (``fields``), all-null columns (``blank``) and row group sizes (``groups``)."""
        files_df = self._spark.read.format("binaryFile").load(
            self._root, **_PARQUET_READ_OPTIONS
        )
        schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))

        def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(_read_footer, batch[0].to_pylist())), schema
                )

        return checkpoint_dataframe(
            files_df.select("_metadata.file_path").mapInArrow(
                read_footers, _FOOTER_SCHEMA
            )
        )

    def renamed(self, name: Column) -> Column:
        """Map a source column name to its normalized name in ``rows``."""
        renames = map_from_arrays(
            string_array(list(self._renames)),
            string_array(list(self._renames.values())),
        )
        return coalesce(try_element_at(renames, trim(name)), name)

    def rows(self) -> DataFrame:
        """Read all rows with their file path (``_file``) and row index (``_row``). Missing columns are null.

        Uses a single Parquet scan if column names and types are consistent across files. Otherwise, each task reads
        row groups through Arrow and casts them, because Spark cannot read a 64-bit integer as a double.
        """
        fields_df = (
            self.footers.select(posexplode("fields"))
            .groupBy("col.name", "col.type")
            .agg(F.min("pos"))
        )
        variants_by_col = defaultdict(list)
        for name, sql_type, _ in sorted(
            fields_df.collect(), key=lambda field: (field[2], *field)
        ):
            variants_by_col[self._renames.get(name.strip(), name)].append(
                (name, sql_type)
            )
        if not variants_by_col:
            raise FileNotFoundError(f"no Parquet files under {self._root}")
        if any(len(variants) > 1 for variants in variants_by_col.values()):
            return self._cast_in_tasks(
                {
                    name: _widest_type({dtype for _, dtype in variants})
                    for name, variants in variants_by_col.items()
                }
            )
        reader = self._spark.read.schema(
            to_ddl(dict(variant for (variant,) in variants_by_col.values()))
        )
        df = reader.parquet(self._root, **_PARQUET_READ_OPTIONS)
        return df.select("*", "_metadata.file_path", "_metadata.row_index").toDF(
            *variants_by_col, "_file", "_row"
        )

    def _cast_in_tasks(self, types: Mapping[str, str]) -> DataFrame:
        renames = self._renames
        target_schema = to_arrow_schema(StructType.fromDDL(to_ddl(types)))

        def read_row_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                row_offset = sum(split["groups"][: split["pos"]])
                for rows in _open_parquet_file(split["_file"]).iter_batches(
                    row_groups=[split["pos"]], use_threads=False
                ):
                    source_cols = {
                        renames.get(name.strip(), name): rows[name]
                        for name in rows.schema.names
                    }
                    nulls = pa.nulls(len(rows))
                    cast_cols = {
                        field.name: source_cols.get(field.name, nulls).cast(
                            field.type, safe=False
                        )
                        for field in target_schema
                    }
                    metadata_cols = {
                        "_file": pa.repeat(split["_file"], len(rows)),
                        "_row": row_offset + np.arange(len(rows)),
                    }
                    yield pa.record_batch(cast_cols | metadata_cols)
                    row_offset += len(rows)

        splits_df = self.footers.select("_file", "groups", posexplode("groups"))
        num_tasks = (splits_df.agg(F.sum("col")).first()[0] or 0) // _ROWS_PER_TASK
        repartitioned_df = splits_df.repartitionByRange(
            max(num_tasks, self._spark.sparkContext.defaultParallelism), "_file", "pos"
        )
        return repartitioned_df.mapInArrow(
            read_row_groups, to_ddl({**types, "_file": "string", "_row": "bigint"})
        )


def _widest_type(types: set[str]) -> str:
    """Return a common supertype of ``types``, falling back to string."""
    known_types = types - {"void"} or types
    if len(known_types) == 1:
        return known_types.pop()
    if known_types == {"timestamp", "timestamp_ntz"}:
        return "timestamp"
    return "double" if known_types == {"bigint", "double"} else "string"


def _open_parquet_file(uri: str) -> pq.ParquetFile:
    fs, path = files.resolve_arrow_path(uri)
    return pq.ParquetFile(path, filesystem=fs)


def _read_footer(uri: str) -> dict:
    with _open_parquet_file(uri) as file:
        types = {
            field.name: field.dataType.simpleString()
            for field in from_arrow_schema(file.schema_arrow)
        }
        row_groups = [file.metadata.row_group(i) for i in range(file.num_row_groups)]
        populated_cols = set()
    for chunk in (
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ):
        if not chunk.is_stats_set or chunk.statistics.null_count != chunk.num_values:
            populated_cols.add(chunk.path_in_schema)
    return {
        "_file": uri,
        "fields": [
            {"name": name, "type": _TYPE_PROMOTIONS.get(sql_type, sql_type)}
            for name, sql_type in types.items()
        ],
        "blank": [name for name in types if name not in populated_cols],
        "groups": [row_group.num_rows for row_group in row_groups],
    }
