"""Reports over accepted events and over the sync run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import analytics, runs
from signalyard.plans.common import table
from signalyard.plans.ingest import accepted

HEARTBEAT_INTERVAL = dt.timedelta(hours=6)
DEFAULT_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def event_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events per capture day, event name and app."""
    return analytics.counts_daily(accepted(spark, folder))


def daily_active_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites per capture day and app."""
    return analytics.active_sites_daily(accepted(spark, folder))


def approx_distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sites per capture day and app (HyperLogLog++)."""
    return analytics.approx_sites_daily(accepted(spark, folder))


def ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of arrival minus capture per app."""
    return analytics.delay_quantiles(accepted(spark, folder))


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events captured more than a day before arrival, or more than a minute after it."""
    return analytics.clock_skew(accepted(spark, folder))


def repeated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Identical events delivered in more than one request."""
    return analytics.repeated(accepted(spark, folder))


def site_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest heartbeat per site and app and the version it reported."""
    return analytics.last_seen(accepted(spark, folder))


def app_version_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Sites per app version by their latest heartbeat."""
    return analytics.version_spread(site_last_seen(spark, folder))


def app_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which version of each app a site ran, and when."""
    return analytics.version_history(accepted(spark, folder))


def active_app_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Typed view of 'app.active' events."""
    return analytics.active_snapshot(accepted(spark, folder))


def property_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level property keys per event name."""
    return analytics.property_keys(accepted(spark, folder))


def top_sites(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n sites sending most accepted events."""
    return analytics.top_sites(accepted(spark, folder), n)


def site_activity_gaps(spark: SparkSession, folder: str, threshold: dt.timedelta = HEARTBEAT_INTERVAL,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Spans in which a site's app sent no heartbeat for longer than the threshold."""
    return analytics.activity_gaps(accepted(spark, folder), threshold, as_of)


def site_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of sites and how many stayed active."""
    return analytics.site_retention(accepted(spark, folder))


def feature_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Share of an app's active sites that used each of its features, per week."""
    return analytics.feature_adoption(accepted(spark, folder))


def sync_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sync run from the per-batch history."""
    return runs.run_report(table(spark, folder, "sync_runs"))


def failed_sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that failed or never finished."""
    return runs.failed_runs(table(spark, folder, "sync_runs"))


def sync_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative rows inserted within each run, batch by batch."""
    return runs.running_total(table(spark, folder, "sync_runs"))
