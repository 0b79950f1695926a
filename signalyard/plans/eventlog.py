"""Event-log jobs: scans, lookups, conversions and log maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.ids import parse_id
from signalyard.operators import eventlog as log_ops
from signalyard.operators.eventlog import EVENT_VIEW, EventLog, event_view
from signalyard.plans.common import (
    COLLECTOR_TENANT,
    EVENT_CONFIG,
    EVENTS_STREAM,
    log_entries,
    sync_config,
    table,
)
from signalyard.session import new_work_folder

ENTRY_COLUMNS = ["tenant", "stream", "entry_id", "data"]


def scan_id_range(
    spark: SparkSession,
    folder: str,
    tenant: str = COLLECTOR_TENANT,
    stream: str = EVENTS_STREAM,
    min_id: str | None = None,
    max_id: str | None = None,
    order: str = "desc",
    count: int = 10,
) -> DataFrame:
    """Entries of a stream between two ids (inclusive), in id order, the first `count` (0 = all)."""
    rows = log_ops.scan_range(log_entries(spark, folder), tenant, stream, parse_id(min_id), parse_id(max_id), order, count)
    return rows.select("rank", "entry_id", "data")


def scan_events_since(
    spark: SparkSession,
    folder: str,
    tenant: str = COLLECTOR_TENANT,
    stream: str = EVENTS_STREAM,
    checkpoint: str | None = "config",
    batch_size: int | None = None,
) -> DataFrame:
    """Events from a checkpoint id on (inclusive), oldest first; default checkpoint from the sync config."""
    if checkpoint == "config":
        cfg = sync_config(spark, folder, EVENT_CONFIG)
        checkpoint = cfg["checkpoint"] if cfg else None
    rows = log_ops.scan_since(log_entries(spark, folder), tenant, stream, parse_id(checkpoint), batch_size, inclusive=True)
    return event_view(rows, keep=("rank",)).select("rank", *EVENT_VIEW)


def list_streams(spark: SparkSession, folder: str, tenant: str = COLLECTOR_TENANT) -> DataFrame:
    """Streams of one tenant with their entry counts."""
    return log_ops.list_streams(log_entries(spark, folder), tenant)


def lookup_event(
    spark: SparkSession, folder: str, ids: list[str] | DataFrame, tenant: str = COLLECTOR_TENANT, stream: str = EVENTS_STREAM
) -> DataFrame:
    """Typed events stored under the given ids; unknown ids give no row."""
    wanted = log_ops.ids_frame(spark, ids) if isinstance(ids, list) else ids
    found = log_ops.lookup(log_entries(spark, folder), tenant, stream, wanted)
    return event_view(found).select(*EVENT_VIEW)


def latest_events(
    spark: SparkSession, folder: str, tenant: str = COLLECTOR_TENANT, stream: str = EVENTS_STREAM, n: int | None = None
) -> DataFrame:
    """The newest n events of a stream (all when n is None), newest first."""
    rows = log_ops.stream_of(log_entries(spark, folder), tenant, stream)
    ranked = log_ops.ranked(rows, descending=True, limit=n)
    return event_view(ranked, keep=("rank",)).select("rank", *EVENT_VIEW)


def entries_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the event streams ('events:*') as the typed event table."""
    rows = log_entries(spark, folder).where(F.col("stream").startswith("events:"))
    return event_view(rows, keep=("tenant", "stream")).select("tenant", "stream", *EVENT_VIEW)


def pack_entries(spark: SparkSession, folder: str, id_column: str = "name") -> DataFrame:
    """Site records as log entries: id plus a map of non-null fields as text."""
    return log_ops.pack_rows(table(spark, folder, "site_records"), id_column)


def imported_log(spark: SparkSession, folder: str, path: str | None = None) -> EventLog:
    """The given log dump loaded into the partitioned log layout below the shared folder."""
    log = EventLog(spark, path or new_work_folder(spark, "log"))
    log.import_entries(table(spark, folder, "stream_entries"))
    return log


def log_after(log: EventLog) -> DataFrame:
    return log.entries().select(*ENTRY_COLUMNS)


def delete_events(
    spark: SparkSession,
    folder: str,
    ids: list[str] | DataFrame,
    tenant: str = COLLECTOR_TENANT,
    stream: str = EVENTS_STREAM,
) -> DataFrame:
    """Delete entries of one stream by id; returns the whole log afterwards."""
    log = imported_log(spark, folder)
    wanted = log_ops.ids_frame(spark, ids) if isinstance(ids, list) else ids
    log.delete(tenant, stream, wanted)
    return log_after(log)


def drop_stream(
    spark: SparkSession, folder: str, tenant: str = "collector-b.example", stream: str = "jobs"
) -> DataFrame:
    """Drop one stream; returns the log afterwards."""
    log = imported_log(spark, folder)
    log.drop_stream(tenant, stream)
    return log_after(log)


def retain_newest(
    spark: SparkSession, folder: str, n: int | None = None, protect: dict[tuple[str, str], str] | None = None
) -> DataFrame:
    """Exact retention of the n newest entries per stream (0 or None: 100,000); returns the kept log."""
    log = imported_log(spark, folder)
    log.trim(n, protect)
    return log_after(log)
