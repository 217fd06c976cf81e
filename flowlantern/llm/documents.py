"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowlantern.llm.texts import SLICE_BYTES, text_slices
from flowlantern.operators.joins import join_lookup
from flowlantern.session import SHUFFLE_PARTITIONS

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, digest: bigint>"

TextBatchFunc = Callable[[list[bytes]], Sequence[np.ndarray | pa.Array | list]]


def document_key() -> Column:
    """Build a non-null document key that sorts by id and distinguishes different texts with the same id."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column, names: Sequence[str]) -> DataFrame:
    """Evaluate ``struct_col`` once and add the fields in ``names`` as top-level columns."""
    tmp_col = temp_column_name()
    return (
        df.withColumn(tmp_col, struct_col)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def with_text_columns(
    docs: DataFrame,
    make_batch_func: Callable[[], TextBatchFunc],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed independently for each text without a shuffle.

    Each task calls ``make_batch_func`` once. The returned function maps a slice of texts to the column values.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = make_batch_func()
        for batch in batches:
            for _, texts in text_slices(batch, slice_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_func(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_fields(docs, compute.asNondeterministic()(text_bytes()), schema.names)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    make_columns: Callable[[Column], Mapping[str, Column]],
    *,
    few: bool = False,
) -> DataFrame:
    """Left join ``results`` on the ``document`` key and add the columns returned by ``make_columns``.

    ``make_columns`` receives the matching result row as a struct, or null if there is no match. Set ``few`` when
    ``results`` should be small: it is then measured and broadcast if it fits, which avoids shuffling the text.
    """
    key = temp_column_name()
    result_col = temp_column_name()
    keyed = docs.withColumn(key, document_key())
    lookup = results.select(
        col("document").alias(key),
        struct(*results.drop("document").columns).alias(result_col),
    )
    joined = (
        join_lookup(keyed, lookup, [key], spread_by=key, how="left")
        if few
        else keyed.join(lookup, key, "left")
    )
    return joined.withColumns(dict(make_columns(col(result_col)))).drop(key, result_col)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    spread_by: str,
    finish: Callable[[DataFrame], DataFrame] = lambda agg_df: agg_df,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, using a salted join to avoid sending a whole group to one task.

    Rows are salted by a hash of ``spread_by`` and each aggregate row is replicated for its group's salts, so a hot
    key is spread across tasks. ``finish`` may add columns to the aggregates or filter them; filtering out a group
    also drops its rows.
    """
    num_salts = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(num_salts)))
    agg_df = finish(
        salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    )
    return salted.join(
        agg_df.withColumn("salt", explode("salt")).hint("merge"), [*keys, "salt"]
    ).drop("salt")
