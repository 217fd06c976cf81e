"""Write flow files with each feature downcast to the smallest type that fits its values in that output.

A Spark write uses a single schema, but each output may need a different one. Spark therefore selects the types
and splits the outputs into shards of bounded size, and each task writes its shards through Arrow. The number
of passes is independent of the number of outputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, sort_array, struct

from flowlantern.catalog import FEATURES
from flowlantern.functions.features import feature_name
from flowlantern.operators.joins import apply_in_shards
from flowlantern.operators.narrowing import parquet_type, compute_value_ranges
from flowlantern.sources import files
from flowlantern.sources.flow_files import OUTPUT
from flowlantern.sources.stores import replace_partitions
from flowlantern.workspace import checkpoint_dataframe

ROWS_PER_PART = 100_000

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}


def write_narrowed_outputs(
    flows_df: DataFrame,
    root: str,
    features: Sequence[str] = FEATURES,
    key: str = "flow_id",
    part_rows: int = ROWS_PER_PART,
) -> int:
    """Write or overwrite one directory per ``OUTPUT`` value and return the number of rows written.

    Each directory contains the selected types as JSON and the Parquet part files under ``flows``. Rows are sharded
    by the ID column ``key``. ``flows_df`` is evaluated more than once.
    """
    type_entry = struct(feature_name("feature_index", features), parquet_type())
    types_df = checkpoint_dataframe(
        compute_value_ranges(flows_df, OUTPUT, features)
        .groupBy(OUTPUT)
        .agg(
            map_from_entries(sort_array(collect_list(type_entry))).alias(
                "storage_types"
            )
        )
    )
    replace_partitions(types_df, root, OUTPUT, "json")
    root_uri = files.qualify_path(flows_df.sparkSession, root)
    row_counts_df = apply_in_shards(
        flows_df,
        types_df,
        OUTPUT,
        lambda rows, output_types: _write_part(
            rows, dict(output_types["storage_types"][0].as_py()), root_uri
        ),
        "rows bigint",
        spread_by=key,
        shard_rows=part_rows,
    )
    return row_counts_df.agg(F.sum("rows")).first()[0] or 0


def _write_part(
    rows: pa.Table, storage_types: dict[str, str], root_uri: str
) -> pa.Table:
    """Write a part file atomically under a deterministic name, so task retries and failures are safe."""
    fs, root = files.resolve_arrow_path(root_uri)
    output_dir = f"{root}/{OUTPUT}={rows[OUTPUT][0]}/flows"
    columns = {
        name: rows[name] for name in rows.column_names if name not in (OUTPUT, "shard")
    }
    columns |= {
        name: rows[name].cast(_ARROW_TYPES[sql_type])
        for name, sql_type in storage_types.items()
    }
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
    fs.create_dir(output_dir)
    pq.write_table(pa.table(columns), temp_path, filesystem=fs)
    fs.move(temp_path, f"{output_dir}/part-{rows['shard'][0]}.parquet")
    return pa.table({"rows": [len(rows)]})
