"""Reports on site activity and backlog, and streaming state, on small rows with known answers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from signalyard.operators import analytics, ingest, monitor
from signalyard.operators.eventlog import distinct_entries
from signalyard.plans.common import COLLECTOR_TENANT, EVENTS_STREAM
from signalyard.plans.sync import sync_events
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming import logs, quota
from signalyard.streaming.common import run_available

UTC = dt.timezone.utc
EVENT = "event_name string, site string, app string, captured_at timestamp"
ENTRY = "tenant string, stream string, entry_id string, data map<string,string>"
DELIVERY = ("tenant string, stream string, consumer_group string, consumer string, entry_id string, "
            "delivered_at timestamp, acked_at timestamp")


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def test_activity_gaps(spark):
    beats = [at(1), at(1), at(1, 6), at(1, 13), at(4, 1), at(4, 2)]
    rows = [("app_heartbeat", "s", "a", t) for t in beats] + [("other", "s", "a", at(2)), ("app_heartbeat", None, "a", at(2))]
    found = analytics.activity_gaps(spark.createDataFrame(rows, EVENT), dt.timedelta(hours=6), at(4, 9))
    got = {(r.gap_start.astimezone(UTC), r.gap_end and r.gap_end.astimezone(UTC), r.gap_seconds / 3600) for r in found.collect()}
    assert got == {(at(1, 6), at(1, 13), 7.0), (at(1, 13), at(4, 1), 60.0), (at(4, 2), None, 7.0)}


def test_site_retention_lists_quiet_weeks(spark):
    rows = [("e", "s1", None, at(2)), ("e", "s1", None, at(16)), ("e", "s2", None, at(8, 23)), ("e", "s3", None, at(9)),
            ("e", None, None, at(30))]
    got = {(r.cohort_week.day, r.week_number, r.cohort_sites, r.active_sites, r.retention)
           for r in analytics.site_retention(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {(2, 0, 2, 2, 1.0), (2, 1, 2, 0, 0.0), (2, 2, 2, 1, 0.5), (9, 0, 1, 1, 1.0), (9, 1, 1, 0, 0.0)}


def test_feature_adoption(spark):
    rows = [("crm_deal", "s1", "crm", at(2)), ("crm_deal", "s1", "crm", at(3)), ("app_heartbeat", "s2", "crm", at(3)),
            ("crm_", "s3", "crm", at(4)), ("app_heartbeat", "s1", "app", at(4)), ("hr_leave", "s4", "crm", at(4))]
    got = [tuple(r) for r in analytics.feature_adoption(spark.createDataFrame(rows, EVENT)).collect()]
    assert got == [(dt.date(2026, 3, 2), "crm", "deal", 1, 4, 0.25)]


def test_lag_series(spark):
    ids = [int(t.timestamp() * 1000) for t in (at(1, 0, 5), at(1, 0, 10), at(1, 2, 5))]
    entries = distinct_entries(spark.createDataFrame([("t", "s", f"{i}-0", {}) for i in ids], ENTRY))
    rows = [("t", "s", "g", "c", f"{ids[0]}-0", at(1, 0, 20), at(1, 1, 20)), ("t", "s", "g", "c", f"{ids[1]}-0", at(1, 1, 0), None),
            ("t", "s", "g", "c", "5-5", at(1, 3), None)]
    deliveries = spark.createDataFrame(rows, DELIVERY)
    series = monitor.consumer_lag_series(entries, deliveries).orderBy("hour").collect()
    assert [(r.hour.astimezone(UTC).hour, r.pending, r.undelivered, r.lag) for r in series] == [
        (0, 1, 1, 2), (1, 1, 0, 1), (2, 1, 1, 2), (3, 1, 1, 2)]


def test_bulk_bodies(spark):
    good = '{"event_name":"e","captured_at":"2026-03-01"}'
    bodies = {1: f'[{good}, {{"event_name":"x","event_name":"y","captured_at":"2026-03-01"}}, 7]', 2: f"[{good}] more",
              3: f"[{good}][1]", 4: "[]", 5: f"[{good}]  "}
    rows = [(i, "c", at(1), body) for i, body in bodies.items()]
    bulk = spark.createDataFrame(rows, "request_id bigint, client string, received_at timestamp, events string")
    got = {(r.request_id, r.pos): (r.accepted, r.event_name, r.error) for r in ingest.split_bulk(bulk).collect()}
    assert got == {(1, 0): (True, "e", None), (1, 1): (True, "y", None), (1, 2): (False, None, ingest.NOT_AN_OBJECT),
                   (2, None): (False, None, ingest.NOT_A_LIST), (3, None): (False, None, ingest.NOT_A_LIST),
                   (5, 0): (True, "e", None)}


def test_late_request_takes_its_rank(spark, scratch):
    schema = "request_id bigint, client string, received_at timestamp"
    fields = [F.lit(None).cast("string").alias(c) for c in ingest.EVENT_COLUMNS]
    spark.createDataFrame([], schema).withColumn("events", F.lit("")).write.parquet(f"{scratch}/bulk/1")
    args = {"single_dir": f"{scratch}/single/*", "bulk_dir": f"{scratch}/bulk/*", "marks_path": f"{scratch}/marks",
            "requests_path": f"{scratch}/requests", "checkpoint": f"{scratch}/checkpoint", "limit": 1}
    for n, rows in enumerate([[(1, "c", at(20, 0, 2)), (2, "c", at(25))], [(3, "c", at(20, 0, 1)), (1, "c", at(20, 0, 2))]]):
        spark.createDataFrame(rows, schema).select("*", *fields).write.parquet(f"{scratch}/single/{n}")
        quota.run_quota_until_caught_up(spark, **args)
    got = {r.request_id: (r["rank"], r.over_quota) for r in quota.current_marks(spark, f"{scratch}/marks").collect()}
    assert got == {1: (2, True), 2: (1, False), 3: (1, False)}


def test_handler_and_replay(spark, scratch):
    whole = {"event_name": "e", "captured_at": "2026-03-01"}
    rows = [("t", "s", "1-0", whole), ("t", "s", "2-0", whole), ("t", "s", "3-0", {"event_name": ""})]
    spark.createDataFrame(rows, ENTRY).write.parquet(f"{scratch}/in/1")
    deliveries = spark.createDataFrame([("t", "s", "default", "c", "1-0", at(1), at(1))], DELIVERY)

    def run():
        run_available(logs.start_consume(spark, f"{scratch}/in/*", deliveries, f"{scratch}/out", f"{scratch}/checkpoint",
                                         tenant="t", stream="s", handler=logs.check_required))
        again = {r.entry_id: r.processed_again for r in logs.consumed(spark, f"{scratch}/out").collect()}
        return again, {r.entry_id: (r.acknowledged, r.error) for r in logs.handled(spark, f"{scratch}/out").collect()}

    first = run()
    assert first == ({"1-0": False, "2-0": True, "3-0": True},
                     {"2-0": (True, None), "3-0": (False, "Missing required fields: event_name, captured_at")})
    for name in ("0", ".0.crc"):  # as if the run had stopped before its last commit
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    assert run() == first


def test_each_sync_returns_its_own_rows(spark, scratch):
    for name in ("warehouse_events", "sync_configs"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = []
    for ids in (["1-0", "2-0"], [], ["2-10"]):
        rows = [(COLLECTOR_TENANT, EVENTS_STREAM, i, {"event_name": "e"}) for i in ids]
        spark.createDataFrame(rows, ENTRY).write.mode("append").parquet(f"{scratch}/stream_entries.parquet")
        added = sync_events(spark, scratch, f"{scratch}/target", f"{scratch}/runs")
        got.append(sorted(r["name"] for r in added.collect()))
    assert got == [["1-0", "2-0"], [], ["2-10"]]
