"""Shared pieces of the jobs: table access, sync configuration, defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.eventlog import distinct_entries
from signalyard.session import use_utc
from signalyard.sources.tables import read_table

COLLECTOR_TENANT = "collector-a.example"
EVENTS_STREAM = "events:main"
EVENT_CONFIG = "Collector Event"
TABLE_CONFIG = "Site Record"
SOURCE_TABLES = {"Site Record": "site_records", "Usage Report": "usage_reports", "Error Snapshot": "error_snapshots"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct log entries with numeric id parts."""
    return distinct_entries(table(spark, folder, "stream_entries"))


def sync_config(spark: SparkSession, folder: str, name: str) -> dict | None:
    """One sync configuration row (the table holds a handful of rows)."""
    row = table(spark, folder, "sync_configs").where(F.col("config_name") == name).first()
    return None if row is None else row.asDict()
