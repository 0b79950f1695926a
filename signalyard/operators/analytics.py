"""Reports over accepted events: volumes, active sites, delivery delay, versions, properties.

All take the accepted-events frame of `ingest.accepted_events` (endpoint,
request_id, pos, client, received_at and the six normalised event fields).
Grouped figures use partial aggregation, so the site that sends a tenth of
all events is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.times import parse_client_time

HEARTBEAT = "app_heartbeat"
ACTIVE = "app.active"
LATE_SECONDS = 86_400  # captured more than a day before arrival
AHEAD_SECONDS = -60  # captured more than a minute after arrival
INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def delay_seconds():
    return (F.unix_micros("received_at") - F.unix_micros("captured_at")) / F.lit(1_000_000.0)


def counts_daily(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("captured_at").alias("day"), "event_name", "app").agg(
        F.count(F.lit(1)).alias("events")
    )


def active_sites_daily(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("site").isNotNull() & F.col("app").isNotNull())
    return rows.groupBy(F.to_date("captured_at").alias("day"), "app").agg(
        F.count_distinct("site").alias("sites")
    )


def approx_sites_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day and app: fixed memory per group, one pass, no shuffle of sites."""
    rows = events.where(F.col("site").isNotNull() & F.col("app").isNotNull())
    return rows.groupBy(F.to_date("captured_at").alias("day"), "app").agg(
        F.approx_count_distinct("site", rsd).alias("sites_estimate")
    )


def delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of arrival minus capture per app (rank error about 1/accuracy)."""
    rows = events.where(F.col("app").isNotNull()).withColumn("delay", delay_seconds())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("app").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "app", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def clock_skew(events: DataFrame) -> DataFrame:
    delay = delay_seconds()
    kind = F.when(delay < F.lit(AHEAD_SECONDS), F.lit("ahead")).when(delay > F.lit(LATE_SECONDS), F.lit("late"))
    return events.select(
        "endpoint", "request_id", F.col("pos").cast("int").alias("pos"), "site", "app", "event_name",
        "captured_at", "received_at", kind.alias("kind"), delay.alias("delay_seconds"),
    ).where("kind IS NOT NULL")


def repeated(events: DataFrame) -> DataFrame:
    """Groups of identical events (all six fields, nulls equal) delivered at least twice."""
    fields = ["event_name", "captured_at", "site", "app", "user", "properties"]
    return (
        events.groupBy(*fields)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where("copies >= 2")
    )


def json_string(variant, path: str):
    """The value at path when it is a JSON string, else null."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add `name`: a text that is one whole JSON value, as a variant; null for any other (text after the value included).

    A generator of one row parses the text, once: a filter on what is read from the
    value stays above it, and would otherwise repeat the parsing for each use.
    """
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]')))
    parsed = df.withColumn("_both", F.explode(F.array(both)))
    whole = (F.try_variant_get("_both", "$[1]", "string") == "end") & F.try_variant_get("_both", "$[2]", "variant").isNull()
    return parsed.withColumn(name, F.when(whole, F.try_variant_get("_both", "$[0]", "variant"))).drop("_both")


def last_seen(events: DataFrame) -> DataFrame:
    """Latest heartbeat per site and app, with the version it reported."""
    beats = events.where(
        (F.col("event_name") == HEARTBEAT) & F.col("site").isNotNull() & F.col("app").isNotNull()
    )
    latest = F.max(
        F.struct(
            "captured_at", "received_at",
            F.when(F.col("endpoint") == "single", 1).otherwise(0).alias("single_first"),
            "request_id", "pos", "properties",
        )
    )
    grouped = beats.groupBy("site", "app").agg(latest.alias("last"), F.count(F.lit(1)).alias("heartbeats"))
    return with_json(grouped, "last.properties", "props").select(
        "site", "app", F.col("last.captured_at").alias("last_seen"),
        json_string(F.col("props"), "$.app_version").alias("app_version"), "heartbeats",
    )


def version_spread(seen: DataFrame) -> DataFrame:
    counts = seen.groupBy("app", "app_version").agg(F.count(F.lit(1)).alias("sites"))
    per_app = Window.partitionBy("app")
    return counts.withColumn("share", F.col("sites") / F.sum("sites").over(per_app))


def active_snapshot(events: DataFrame) -> DataFrame:
    """'app.active' events with their typed properties (null for a missing key or wrong type)."""
    rows = with_json(events.where(F.col("event_name") == ACTIVE), "properties", "props")
    props = F.col("props")
    obj = F.try_variant_get(props, "$", "map<string,variant>").isNotNull()

    def json_int(key: str):
        value = F.try_variant_get(props, f"$.{key}", "variant")
        return F.when(F.schema_of_variant(value).isin(*INT_TYPES), F.try_variant_get(value, "$", "int"))

    return rows.select(
        "endpoint", "request_id", F.col("pos").cast("int").alias("pos"), "site", "app", "captured_at",
        F.when(obj, parse_client_time(json_string(props, "$.last_active_at"))["ts"]).alias("last_active_at"),
        F.when(obj, json_string(props, "$.app_version")).alias("app_version"),
        F.when(obj, json_string(props, "$.site_plan")).alias("site_plan"),
        F.when(obj, json_int("active_users_6h")).alias("active_users_6h"),
        F.when(obj, json_int("requests_6h")).alias("requests_6h"),
    )


def property_keys(events: DataFrame) -> DataFrame:
    """Top-level property keys per event name, over events whose properties are a strict JSON object."""
    keys = F.map_keys(F.try_variant_get("props", "$", "map<string,variant>"))
    objects = with_json(events, "properties", "props").select("event_name", keys.alias("keys"))
    # no keys, no row; every other event also counts under the null key, which gives the totals in the same pass
    keyed = objects.select("event_name", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("keys"))).alias("prop_key"))
    counts = keyed.groupBy("event_name", "prop_key").agg(F.count(F.lit(1)).alias("events"))
    total = F.max(F.when(F.col("prop_key").isNull(), F.col("events"))).over(Window.partitionBy("event_name"))
    return counts.withColumn("of_events", total).where("prop_key IS NOT NULL")


def top_sites(events: DataFrame, n: int = 20) -> DataFrame:
    """The n sites with most events (ties by site byte order) and their share of events with a site."""
    rows = events.where(F.col("site").isNotNull())
    per_site = rows.groupBy("site").agg(F.count(F.lit(1)).alias("events"))
    total = per_site.agg(F.sum("events").cast("double").alias("total"))  # shares the shuffle of the counts
    top = per_site.orderBy(F.desc("events"), F.col("site").cast("binary")).limit(n)
    order = Window.orderBy(F.desc("events"), F.col("site").cast("binary"))
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "site",
        "events",
        (F.col("events") / F.col("total")).alias("share"),
    )


def activity_gaps(events: DataFrame, threshold: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Spans longer than `threshold` without a heartbeat, per site and app; the last one may still be open at `as_of`.

    A heartbeat's successor is looked up within its day; a day's last heartbeat
    takes the first one of the next day that has any.
    """
    key = ["site", "app"]
    beats = events.where((F.col("event_name") == HEARTBEAT) & F.col("site").isNotNull() & F.col("app").isNotNull()).select(
        *key, F.col("captured_at").alias("gap_start")).distinct().withColumn("day", F.to_date("gap_start"))
    within = Window.partitionBy(*key, "day").orderBy("gap_start")
    ordered = beats.select(*key, "day", "gap_start", F.lead("gap_start").over(within).alias("next"),
                           F.first("gap_start").over(within).alias("first"))
    last = ordered.where("next IS NULL").withColumn(
        "next", F.lead("first").over(Window.partitionBy(*key).orderBy("day")))
    pairs = ordered.where("next IS NOT NULL").unionByName(last)
    micros = F.unix_micros(F.coalesce("next", F.lit(as_of).cast("timestamp"))) - F.unix_micros("gap_start")
    return pairs.where(micros > F.lit(threshold // dt.timedelta(microseconds=1))).select(
        *key, "gap_start", F.col("next").alias("gap_end"), (micros / F.lit(1_000_000.0)).alias("gap_seconds"))


def week_of(time: str):
    """The Monday of a time's week."""
    return F.to_date(F.date_trunc("week", F.col(time)))


def site_retention(events: DataFrame) -> DataFrame:
    """Sites by the week of their first activity, and how many of them were active in each week since."""
    active = events.where(F.col("site").isNotNull()).select("site", week_of("captured_at").alias("week")).distinct()
    started = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("site")))
    weekly = started.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("sites"))
    # from here on there is one row per cohort
    cohorts = weekly.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "sites"))).alias("active"), F.max("week").alias("latest"))
    cohorts = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy(F.lit(0))))
    weeks = cohorts.select("cohort_week", "active", F.try_element_at("active", "cohort_week").alias("cohort_sites"), F.posexplode(
        F.sequence("cohort_week", "latest", F.expr("INTERVAL 7 DAYS"))).alias("week_number", "week"))
    sites = F.coalesce(F.try_element_at("active", "week"), F.lit(0))
    return weeks.select("cohort_week", "week_number", "cohort_sites", sites.cast("bigint").alias("active_sites"),
                        (sites / F.col("cohort_sites")).alias("retention"))


def feature_adoption(events: DataFrame) -> DataFrame:
    """Per week, app and feature: the sites that used it, out of the app's active sites.

    A feature event is named after its app, '_' and the feature.  Every event
    also counts under the null feature, which gives the active sites in the
    same pass.
    """
    prefix = F.concat("app", F.lit("_"))
    feature = F.when(F.col("event_name").startswith(prefix) & (F.col("event_name") != HEARTBEAT)
                     & (F.char_length("event_name") > F.char_length(prefix)),
                     F.substring("event_name", F.char_length(prefix) + 1, F.char_length("event_name")))
    used = events.where(F.col("site").isNotNull() & F.col("app").isNotNull()).select(
        week_of("captured_at").alias("week"), "app", "site", F.explode(F.array(F.lit(None).cast("string"), feature)).alias("feature"))
    sites = used.distinct().groupBy("week", "app", "feature").agg(F.count(F.lit(1)).alias("sites"))
    everyone = F.max(F.when(F.col("feature").isNull(), F.col("sites"))).over(Window.partitionBy("week", "app"))
    return sites.withColumn("active_sites", everyone).where("feature IS NOT NULL").select(
        "week", "app", "feature", "sites", "active_sites", (F.col("sites") / F.col("active_sites")).alias("adoption"))


def version_history(events: DataFrame) -> DataFrame:
    """Spans in which a site's heartbeats of an app kept reporting one version, numbered from 1.

    Spans are found within each day and then joined across days, so a busy
    site's heartbeats are spread over its days.
    """
    order = ["captured_at", "received_at", "single", "request_id", "pos"]
    beats = events.where((F.col("event_name") == HEARTBEAT) & F.col("site").isNotNull() & F.col("app").isNotNull())
    beats = with_json(beats, "properties", "props").select(
        "site", "app", "captured_at", "received_at", (F.col("endpoint") == "single").alias("single"), "request_id", "pos",
        F.to_date("captured_at").alias("day"), json_string(F.col("props"), "$.app_version").alias("app_version"))

    def numbered(rows: DataFrame, keys: list[str], by: list[str], name: str) -> DataFrame:
        along = Window.partitionBy(*keys).orderBy(*by)
        changed = ~F.col("app_version").eqNullSafe(F.lag("app_version").over(along))
        return rows.withColumn("changed", changed.cast("int")).withColumn(name, F.sum("changed").over(along).cast("int"))

    daily = numbered(beats.where("app_version IS NOT NULL"), ["site", "app", "day"], order, "part").groupBy(
        "site", "app", "day", "part", "app_version").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"), F.count(F.lit(1)).alias("heartbeats"))
    return numbered(daily, ["site", "app"], ["day", "part"], "span").groupBy("site", "app", "span", "app_version").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("heartbeats").alias("heartbeats"))
