"""Streaming jobs for alert messages. Every job deduplicates redelivered alerts.

``horizon`` limits how long deduplication state is retained; see ``deduplicate_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, unix_micros, when

from flowlantern.functions.alert_text import format_alert_text
from flowlantern.functions.buckets import HOUR, MICROS, MINUTE
from flowlantern.operators.alerts import (
    aggregate_alert_bursts,
    filter_complete_alerts,
    decode_alerts,
    incidents,
    get_latest_revisions,
)
from flowlantern.operators.joins import Lookup, join_lookup
from flowlantern.operators.metrics import is_under_attack
from flowlantern.operators.throttling import passed_alerts
from flowlantern.schema import get_column_types
from flowlantern.sources import files
from flowlantern.sources.stores import KeyedTable, time_partition, read_or_empty
from flowlantern.streaming.job import (
    StreamJob,
    append_to_table,
    checkpointed_writer,
    maintain_table,
)
from flowlantern.streaming.repeats import deduplicate_stream
from flowlantern.workspace import checkpoint_dataframe, materialize_to_parquet

CHAT, INCOMPLETE = "chat", "incomplete"

_OUTBOX = {
    "alert_id": "bigint",
    "source_tag": "string",
    "batch_id": "bigint",
    "point_time": "timestamp",
    "total_flows": "bigint",
    "attack_count": "bigint",
    "message_text": "string",
    "outbox": "string",
}


def _deduplicate_alerts(alerts: DataFrame, horizon: str | None) -> DataFrame:
    """Deduplicate by ``alert_id``. Runs after decoding to avoid shuffling large payloads."""
    return deduplicate_stream(alerts.drop("payload"), ["alert_id"], horizon)


def keep_history(
    messages: DataFrame, output: str, horizon: str | None = None
) -> StreamJob:
    """Append every alert, including incomplete ones, to the typed ``history`` table."""
    return append_to_table(
        _deduplicate_alerts(decode_alerts(messages).drop("point_time"), horizon),
        output,
        "history",
    )


def notify(
    messages: DataFrame,
    output: str,
    duration_unit: str = "ms",
    horizon: str | None = None,
) -> StreamJob:
    """Write alerts to two outboxes for a chat gateway. The job's result is the current chat messages.

    ``outbox=chat`` receives a message for every complete alert. A revision supersedes the earlier message for the
    same monitor and batch. ``outbox=incomplete`` receives the counts of alerts that report an attack but are missing
    a metric, so that a single flow with invalid values cannot mask an attack in the same batch.
    """
    path = f"{output}/outbox"
    is_complete = col("is_complete")
    alerts = _deduplicate_alerts(
        decode_alerts(messages).filter(is_complete | is_under_attack()), horizon
    )
    text = when(is_complete, format_alert_text(duration_unit))
    outbox = when(is_complete, CHAT).otherwise(INCOMPLETE)
    routed_alerts = alerts.withColumns({"message_text": text, "outbox": outbox}).select(
        *_OUTBOX
    )
    return StreamJob(
        [
            checkpointed_writer(routed_alerts, output)
            .format("parquet")
            .partitionBy("outbox")
            .option("path", path)
        ],
        lambda: read_outboxes(messages.sparkSession, output)
        .select("alert_id", "message_text")
        .dropna(),
    )


def read_outboxes(spark: SparkSession, output: str) -> DataFrame:
    """Read both outboxes written by ``notify``, excluding superseded revisions."""
    return get_latest_revisions(read_or_empty(spark, f"{output}/outbox", _OUTBOX))


def track_incidents(
    messages: DataFrame,
    output: str,
    gap_seconds: int = MINUTE,
    horizon: str | None = None,
) -> StreamJob:
    """Maintain each monitor's alert bursts in ``bursts``. The job's result merges them into incidents.

    Session windows are avoided because they would drop late alerts, which can merge two incidents, and would sort
    all alerts of the busiest monitor in one task. An incomplete alert is included only if it is a revision from a
    monitor, since those always have correct counts.
    """
    eligible_alerts = decode_alerts(messages).filter(
        col("is_complete") | col("point_time").isNotNull()
    )
    columns = (
        "alert_id",
        "source_tag",
        "batch_id",
        "arrived_at",
        "point_time",
        "total_flows",
        "attack_count",
    )
    bursts = aggregate_alert_bursts(
        _deduplicate_alerts(eligible_alerts.select(*columns), horizon), gap_seconds
    )
    keys = ["source_tag", "slot_start", "revised_batch"]
    job = maintain_table(
        bursts, output, "bursts", keys, time_partition("slot_start", HOUR)
    )
    return StreamJob(job.writers, lambda: incidents(job.result(), gap_seconds))


def throttle(
    messages: DataFrame,
    output: str,
    cooldown_seconds: int = MINUTE,
    horizon: str | None = None,
) -> StreamJob:
    """Throttle complete alerts per monitor. The job's result is the alerts that were not suppressed.

    ``decisions`` holds all alerts, with ``suppressed_alerts`` null for the suppressed ones. A late alert
    can change every later decision, so its monitor's alerts are reprocessed starting one cooldown period
    before it. Earlier alerts and other monitors are unaffected.
    """
    spark = messages.sparkSession
    alerts = _deduplicate_alerts(
        filter_complete_alerts(messages).select("alert_id", "source_tag", "arrived_at"),
        horizon,
    )
    types = {**get_column_types(alerts), "suppressed_alerts": "bigint"}
    decisions = KeyedTable(
        f"{output}/decisions", types, ["alert_id"], time_partition("arrived_at", HOUR)
    )

    def upsert_decisions(batch: DataFrame, _: int) -> None:
        pending = candidates = materialize_to_parquet(
            batch, f"{output}/delivery", spark
        )
        if files.exists(spark, decisions.path):
            pending, candidates = _find_alerts_to_reprocess(
                decisions, pending, cooldown_seconds * MICROS
            )
        decisions.upsert(
            pending.join(
                passed_alerts(candidates, cooldown_seconds), "alert_id", "left"
            )
        )

    return StreamJob(
        [checkpointed_writer(alerts, output).foreachBatch(upsert_decisions)],
        lambda: decisions.read(spark).filter(col("suppressed_alerts").isNotNull()),
    )


def _find_alerts_to_reprocess(
    decisions: KeyedTable, batch: DataFrame, cooldown_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Return the new and stored alerts affected by ``batch``, and the subset not suppressed by a finalized alert."""
    spark = batch.sparkSession
    arrival_micros = unix_micros("arrived_at")
    decisions.recover(spark)
    monitor_key = struct("source_tag").alias("monitor")
    cutoffs = Lookup(
        batch.groupBy(monitor_key).agg(
            (F.min(arrival_micros) - cooldown_micros).alias("open_from")
        )
    )
    min_cutoff = cutoffs.rows.agg(F.min("open_from")).first()[0]
    if min_cutoff is None:
        return batch, batch
    recent = decisions.read_from(
        spark, (min_cutoff - cooldown_micros) // (HOUR * MICROS)
    ).select("*", monitor_key)
    recent = cutoffs.attach_to(recent, ["monitor"], spread_by="alert_id")
    is_affected = arrival_micros >= col("open_from")
    affected = recent.filter(is_affected).select(*batch.columns)
    pending = checkpoint_dataframe(
        affected.unionByName(batch).dropDuplicates(["alert_id"])
    )
    finalized = recent.filter(~is_affected & col("suppressed_alerts").isNotNull())
    cooldown_ends = finalized.groupBy("monitor").agg(
        (F.max(arrival_micros) + cooldown_micros).alias("until")
    )
    joined = join_lookup(
        pending.select("*", monitor_key),
        cooldown_ends,
        ["monitor"],
        spread_by="alert_id",
        how="left",
    )
    return pending, joined.filter(arrival_micros >= coalesce("until", arrival_micros))
