"""Streaming jobs for flow messages, other than the monitor itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, shiftright, struct

from flowlantern.catalog import CATALOG, RATES, Catalog, get_feature_columns
from flowlantern.functions.buckets import (
    DAY,
    MICROS,
    MINUTE,
    bucket_start,
    micros_between,
)
from flowlantern.functions.features import IS_NULL, count_features
from flowlantern.models.classifier import Classifier
from flowlantern.operators.messages import decode_flows
from flowlantern.operators.metrics import compute_flow_metrics
from flowlantern.operators.preparation import fill_missing
from flowlantern.operators.quantiles import compute_rate_percentiles
from flowlantern.operators.relational import top_n_per_key
from flowlantern.schema import require_columns, get_column_types
from flowlantern.sources.stores import KeyedTable, time_partition
from flowlantern.streaming.job import (
    StreamJob,
    append_to_table,
    open_batch_log,
    checkpointed_writer,
    maintain_table,
)
from flowlantern.workspace import materialize_to_parquet

# Deduplicated messages are grouped into ranges of 2**22 flow ids, spread over at most _RANGES partitions.
_RANGE_BITS, _RANGES = 22, 1024


def score_messages(
    messages: DataFrame,
    model: Classifier,
    catalog: Catalog = CATALOG,
    keep_scaled: bool = False,
) -> DataFrame:
    """Decode and classify every message. Unparseable messages are scored as all-zero flows."""
    features = get_feature_columns(catalog)
    require_columns(
        features, model.features, f"the message schema for model {model.name!r}"
    )
    flows = fill_missing(
        decode_flows(messages, catalog).drop("payload", "is_object"), features
    )
    return model.score(flows, keep_scaled).withColumns(
        {
            "benign_probability": 1 - col("attack_probability"),
            "model_name": lit(model.name),
        }
    )


def store_decoded_messages(
    messages: DataFrame, output: str, catalog: Catalog = CATALOG
) -> StreamJob:
    """Append messages to ``flows`` as typed rows, filling missing features with 0 and recording their count."""
    features = get_feature_columns(catalog)
    decoded = decode_flows(messages, catalog).withColumn(
        "missing_features", count_features(IS_NULL, features)
    )
    return append_to_table(
        fill_missing(decoded.drop("payload", "is_object"), features), output, "flows"
    )


def archive_flows(scored_flows: DataFrame, output: str) -> StreamJob:
    """Append each micro-batch of scored flows to ``archive``."""
    archive = open_batch_log(scored_flows, output, "archive")
    writer = checkpointed_writer(scored_flows, output).foreachBatch(archive.append)
    return StreamJob([writer], lambda: archive.read(scored_flows.sparkSession))


def aggregate_metrics_by_event_time(
    messages: DataFrame,
    model: Classifier,
    output: str,
    catalog: Catalog = CATALOG,
    max_delay_seconds: int = 10 * MINUTE,
) -> StreamJob:
    """Maintain traffic metrics per minute of event time in ``minutes``, updating them as late messages arrive.

    Messages with no ``sent_at``, or delayed beyond ``max_delay_seconds``, go to ``set_aside/messages``. Delay is
    measured per message, from ``sent_at`` to ``arrived_at``. A watermark is unsuitable because one producer with a
    fast clock would advance it past every other producer's messages.
    """
    is_on_time = coalesce(
        micros_between("sent_at", "arrived_at") <= max_delay_seconds * MICROS,
        lit(False),
    )
    scored_flows = score_messages(messages.filter(is_on_time), model, catalog)
    metrics = compute_flow_metrics(
        scored_flows, bucket_start("sent_at", MINUTE).alias("minute_start")
    )
    metrics_job = maintain_table(
        metrics,
        output,
        "minutes",
        ["minute_start"],
        time_partition("minute_start", DAY),
    )
    quarantine_job = append_to_table(
        messages.filter(~is_on_time), f"{output}/set_aside", "messages"
    )
    return StreamJob(
        [*metrics_job.writers, *quarantine_job.writers], metrics_job.result
    )


def maintain_rate_percentiles(
    messages: DataFrame, output: str, catalog: Catalog = CATALOG
) -> StreamJob:
    """Maintain percentiles of both flow rates per minute of arrival time in ``percentiles``."""
    rates = decode_flows(
        messages, [feature for feature in catalog if feature.column in RATES]
    )
    percentiles = compute_rate_percentiles(
        rates, bucket_start("arrived_at", MINUTE).alias("minute_start")
    )
    return maintain_table(
        percentiles,
        output,
        "percentiles",
        ["minute_start", "metric"],
        time_partition("minute_start", DAY),
    )


def drop_resent(messages: DataFrame, output: str) -> StreamJob:
    """Deduplicate messages by flow id into ``kept``, retaining the earliest arrival even if it is read late.

    The table is partitioned by flow id range, and a micro-batch reads only the ids in the affected ranges.
    All messages without a flow id are retained.
    """
    spark = messages.sparkSession
    is_flow_id_null = isnull("flow_id")
    dedup_id = coalesce("flow_id", "message_id")
    keyed = messages.withColumn(
        "identity", struct(is_flow_id_null.alias("anonymous"), dedup_id.alias("number"))
    )
    partition_expr = pmod(shiftright(dedup_id, _RANGE_BITS), lit(_RANGES))
    table = KeyedTable(
        f"{output}/kept", get_column_types(keyed), ["identity"], partition_expr
    )

    def merge_batch(batch: DataFrame, _: int) -> None:
        order_by = ["arrived_at", "message_id"]
        table.keep_first(
            materialize_to_parquet(
                top_n_per_key(batch, ["identity"], order_by),
                f"{output}/delivery",
                spark,
            ),
            order_by,
        )

    return StreamJob(
        [checkpointed_writer(keyed, output).foreachBatch(merge_batch)],
        lambda: table.read(spark).drop("identity"),
    )
