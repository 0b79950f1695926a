"""Typed readers for the collector's tables, stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, TS, B = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_FIELDS = ("event_name", "captured_at", "site", "app", "user", "properties")

SCHEMAS: dict[str, T.StructType] = {
    # single-event requests as they landed; every client field is text
    "event_payloads": _schema(
        ("request_id", L), ("client", S), ("received_at", TS),
        *((f, S) for f in EVENT_FIELDS),
    ),
    # bulk requests as they landed; the body is meant to be a JSON list of events
    "bulk_requests": _schema(("request_id", L), ("client", S), ("received_at", TS), ("events", S)),
    # the ordered event log: one row per entry (copies possible), fields as a text map
    "stream_entries": _schema(
        ("tenant", S), ("stream", S), ("entry_id", S), ("data", T.MapType(S, S, True))
    ),
    # consumer-group delivery records, latest delivery per group and entry
    "deliveries": _schema(
        ("tenant", S), ("stream", S), ("consumer_group", S), ("consumer", S), ("entry_id", S),
        ("delivered_at", TS), ("acked_at", TS),
    ),
    # the warehouse copy of the event log
    "warehouse_events": _schema(
        ("name", S), ("event_name", S), ("captured_at", TS), ("properties", S), ("site", S),
        ("user", S), ("app", S), ("received_at", TS), ("creation", TS), ("modified", TS),
        ("tenant", S), ("stream", S),
    ),
    "sync_configs": _schema(
        ("config_name", S), ("enabled", B), ("source", S), ("creation_key", S), ("primary_key", S),
        ("checkpoint", S), ("table_name", S), ("row_size", L),
    ),
    "sync_runs": _schema(
        ("run_id", L), ("config", S), ("status", S), ("batch_id", L), ("batch_count", L),
        ("inserted", L), ("skipped", L), ("checkpoint", S), ("error", S), ("started_at", TS),
        ("ended_at", TS), ("batch_size", L),
    ),
    "site_records": _schema(
        ("name", S), ("creation", TS), ("modified", TS), ("owner", S), ("site", S), ("plan", S),
        ("seats", L), ("amount", T.DoubleType()), ("docstatus", L), ("notes", S),
    ),
    "usage_reports": _schema(
        ("name", L), ("creation", TS), ("modified", TS), ("site", S), ("app", S), ("active_users", L), ("requests", L),
    ),
    "error_snapshots": _schema(
        ("name", L), ("creation", TS), ("modified", TS), ("site", S), ("error", S), ("traceback", S), ("seen", B),
    ),
    "log_files": _schema(("path", S), ("modified_at", TS), ("length", L), ("content", T.BinaryType())),
}


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the collector's tables from `folder`, with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(folder, name))
