"""Jobs over the collector's rotated text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import applog
from signalyard.plans.common import table

ENTRY_COLUMNS = ["path", "entry_no", "timestamp", "level", "message"]


def entries(spark: SparkSession, folder: str, lenient: bool = False) -> DataFrame:
    return applog.log_entries(table(spark, folder, "log_files"), lenient)


def applog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered entries with timestamp, level and multi-line message, per file."""
    return entries(spark, folder).select(*ENTRY_COLUMNS)


def applog_entries_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The collector's own lenient reading of its log tail, kept for comparison."""
    return entries(spark, folder, lenient=True).select(*ENTRY_COLUMNS)


def applog_count(spark: SparkSession, folder: str, level: str | None = None) -> DataFrame:
    """Number of entries, optionally of one exact level."""
    return applog.count_entries(entries(spark, folder), level)


def applog_page(
    spark: SparkSession, folder: str, level: str | None = None, start: int = 0, page_length: int = 20
) -> DataFrame:
    """A newest-first page of entries."""
    return applog.page(entries(spark, folder), level, start, page_length)


def applog_lookup(spark: SparkSession, folder: str, ids: list[tuple[str, int]] | DataFrame) -> DataFrame:
    """Entries by (path, entry_no); unknown ids give an empty message."""
    wanted = ids if isinstance(ids, DataFrame) else spark.createDataFrame(ids, "path string, entry_no bigint")
    return applog.lookup(entries(spark, folder), wanted)


def applog_level_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per day and level."""
    return applog.level_daily(entries(spark, folder))


def applog_reject_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected-event records recovered from ERROR entries."""
    return applog.reject_records(entries(spark, folder))
