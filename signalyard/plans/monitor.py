"""Monitoring jobs over the event log and delivery records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.ids import entry_id, id_after, parse_id
from signalyard.operators import monitor
from signalyard.operators.eventlog import DEFAULT_MAX_LENGTH
from signalyard.plans.common import COLLECTOR_TENANT, EVENT_CONFIG, EVENTS_STREAM, log_entries, sync_config, table

DEFAULT_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def _as_of_ms(spark: SparkSession, entries: DataFrame, as_of: dt.datetime | None) -> int:
    if as_of is None:
        return int(monitor.max_id_ms(entries) or 0)
    return int(as_of.timestamp() * 1000)


def stream_length(spark: SparkSession, folder: str) -> DataFrame:
    """Entries retained per stream."""
    return monitor.stream_length(log_entries(spark, folder))


def stream_rate(spark: SparkSession, folder: str, as_of: dt.datetime | None = None, minutes: int = 1) -> DataFrame:
    """Entries per stream with id time at or after as_of - minutes (default as_of: newest id)."""
    entries = log_entries(spark, folder)
    return monitor.stream_rate(entries, _as_of_ms(spark, entries, as_of), minutes)


def stream_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per stream per minute."""
    return monitor.stream_rate_series(log_entries(spark, folder))


def stream_size(spark: SparkSession, folder: str) -> DataFrame:
    """Payload bytes per stream with a readable label."""
    return monitor.stream_size(log_entries(spark, folder))


def stream_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Pending plus undelivered entries per stream and consumer group."""
    return monitor.stream_lag(log_entries(spark, folder), table(spark, folder, "deliveries"))


def consumer_lag_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly backlog per stream and consumer group."""
    return monitor.consumer_lag_series(log_entries(spark, folder), table(spark, folder, "deliveries"))


def consumer_stats(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending count and idle time per consumer, with group totals."""
    return monitor.consumer_stats(table(spark, folder, "deliveries"), as_of)


def unacked_entries(
    spark: SparkSession,
    folder: str,
    tenant: str = COLLECTOR_TENANT,
    stream: str = EVENTS_STREAM,
    consumer_group: str = "default",
    consumer: str = "worker-2",
    as_of: dt.datetime = DEFAULT_AS_OF,
    count: int = 100,
) -> DataFrame:
    """A consumer's remaining work: own pending, others' stale pending, then undelivered."""
    return monitor.unacked_entries(
        log_entries(spark, folder), table(spark, folder, "deliveries"), tenant, stream, consumer_group, consumer, as_of, count
    )


def stream_summary(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One monitoring row per stream."""
    entries = log_entries(spark, folder)
    return monitor.stream_summary(entries, table(spark, folder, "deliveries"), _as_of_ms(spark, entries, as_of))


def id_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose stored arrival time goes backwards in id order, or is unreadable."""
    return monitor.id_order_violations(log_entries(spark, folder))


def event_checkpoints(spark: SparkSession, folder: str) -> dict[tuple[str, str], tuple[int, int] | None]:
    cfg = sync_config(spark, folder, EVENT_CONFIG)
    return {(COLLECTOR_TENANT, EVENTS_STREAM): parse_id(cfg["checkpoint"]) if cfg else None}


def retention_unsynced_loss(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """What keeping the n newest per stream would drop, and the part not yet synced."""
    return monitor.retention_loss(log_entries(spark, folder), n or DEFAULT_MAX_LENGTH, event_checkpoints(spark, folder))


def unsynced_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Entries after the event sync checkpoint, and the oldest and newest of them."""
    cfg = sync_config(spark, folder, EVENT_CONFIG)
    text = cfg["checkpoint"] if cfg else None
    rows = log_entries(spark, folder).where(
        (F.col("tenant") == COLLECTOR_TENANT) & (F.col("stream") == EVENTS_STREAM)
    ).where(id_after("id_ms", "id_seq", parse_id(text)))
    agg = rows.agg(
        F.count(F.lit(1)).alias("backlog"),
        F.min(F.struct("id_ms", "id_seq")).alias("lo"),
        F.max(F.struct("id_ms", "id_seq")).alias("hi"),
    )
    return agg.select(
        F.lit(EVENT_CONFIG).alias("config_name"),
        F.lit(text).cast("string").alias("checkpoint"),
        "backlog",
        entry_id(F.col("lo.id_ms"), F.col("lo.id_seq")).alias("oldest_id"),
        entry_id(F.col("hi.id_ms"), F.col("hi.id_seq")).alias("newest_id"),
    )


def sync_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on one side only, over the id range the warehouse already covers per stream."""
    from signalyard.functions.ids import id_ms, id_seq

    wh = table(spark, folder, "warehouse_events").select("tenant", "stream", "name").dropDuplicates()
    wh = wh.withColumn("id_ms", id_ms("name")).withColumn("id_seq", id_seq("name"))
    top = wh.groupBy("tenant", "stream").agg(F.max(F.struct("id_ms", "id_seq")).alias("top"))
    logs = log_entries(spark, folder).select("tenant", "stream", F.col("entry_id").alias("name"), "id_ms", "id_seq")
    in_range = logs.join(top, ["tenant", "stream"]).where(
        (F.col("id_ms") < F.col("top.id_ms"))
        | ((F.col("id_ms") == F.col("top.id_ms")) & (F.col("id_seq") <= F.col("top.id_seq")))
    ).select("tenant", "stream", "name")
    keys = ["tenant", "stream", "name"]
    log_only = in_range.join(wh.select(*keys), keys, "left_anti").withColumn("side", F.lit("log_only"))
    wh_only = wh.select(*keys).join(logs.select(*keys), keys, "left_anti").withColumn("side", F.lit("warehouse_only"))
    return log_only.unionByName(wh_only)


def warehouse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse keys (tenant, stream, name) loaded more than once."""
    wh = table(spark, folder, "warehouse_events")
    keys = ["tenant", "stream", "name"]
    whole = F.struct(*[F.col(c) for c in wh.columns])
    grouped = wh.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"),
    )
    identical = F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.where("copies > 1").select(*keys, "copies", identical.alias("identical"))


def stream_volume_anomalies(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Hours whose entry count departs from the stream's usual volume at that hour of day."""
    return monitor.volume_anomalies(log_entries(spark, folder), threshold)
