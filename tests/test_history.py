"""Version spans, sync lag, repair and scheduled syncs, against plain Python over the same rows."""

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from signalyard.operators import analytics, repair, runs
from signalyard.plans import sync

UTC = dt.timezone.utc
EVENT = ("endpoint string, request_id bigint, pos int, event_name string, site string, app string, captured_at timestamp, "
         "received_at timestamp, properties string")
RUN = "run_id bigint, config string, batch_id bigint, checkpoint string, started_at timestamp"


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def test_version_spans_cross_days_and_ties(spark):
    reported = ["1", "1", "2", "2", "2", "1", None, "1", "3"]
    rows = [("single", i, 0, "app_heartbeat", "s", "a", at(1 + i // 2, i), at(9), f'{{"app_version": "{v}"}}' if v else "junk")
            for i, v in enumerate(reported)]
    # the same moment: bulk comes before single
    rows += [("single", 50, 0, "app_heartbeat", "s", "a", at(8), at(9), '{"app_version": "4"}'),
             ("bulk", 60, 1, "app_heartbeat", "s", "a", at(8), at(9), '{"app_version": "3"}'),
             ("bulk", 61, 1, "app_heartbeat", "s", "a", at(8, 1), at(9), '{"app_version": "5"} and more'),
             ("bulk", 62, 1, "app_heartbeat", None, "a", at(8, 1), at(9), '{"app_version": "5"}')]
    got = analytics.version_history(spark.createDataFrame(rows, EVENT)).orderBy("span").collect()
    assert [(r.span, r.app_version, r.heartbeats) for r in got] == [(1, "1", 2), (2, "2", 3), (3, "1", 2), (4, "3", 2), (5, "4", 1)]
    assert got[1].first_seen.astimezone(UTC) == at(2, 2) and got[1].last_seen.astimezone(UTC) == at(3, 4)


def test_lag_matches_a_search_of_all_rows(spark):
    def micros(t):
        return int(t.timestamp() * 1_000_000)

    history = [(1, "log", 0, None, at(1)), (2, "log", 0, f"{micros(at(1, 5)) // 1000}-1", at(2)),
               (3, "log", 0, f"{micros(at(2, 5)) // 1000}-0", at(2, 6)), (3, "log", 1, f"{micros(at(2, 5)) // 1000}-3", at(2, 6)),
               (4, "log", 0, None, at(3)), (5, "table", 0, "2026-03-02 05:00:00", at(2, 8)), (6, "table", 0, None, at(4)),
               (7, "none", 0, None, at(4))]
    places = [("log", micros(at(1, 5)), s) for s in (0, 1, 2)] + [("log", micros(at(2, 5)), s) for s in (3, 4)] + [
        ("table", micros(t), 0) for t in (at(2, 5), at(2, 5), at(3, 7), at(5))]

    def expected(run, config):
        started = min(t for r, c, _, _, t in history if (r, c) == (run, config))
        stored = [(t, r, b, k) for r, c, b, k, t in history if c == config and k and t < started]
        text = max(stored)[3] if stored else None
        after = (-1, 0) if text is None else (int(text.split("-")[0]) * 1000, int(text.split("-")[1])) if config == "log" \
            else (micros(dt.datetime.fromisoformat(text + "+00:00")), 1)
        left = [m for c, m, s in places if c == config and (m, s) > after and m <= micros(started)]
        return config, run, text, (micros(started) - min(left)) / 1e6 if left else None

    found = runs.lag_by_config(spark.createDataFrame(history, RUN),
                               spark.createDataFrame(places, "config string, micros bigint, seq bigint")).collect()
    assert sorted((r.config_name, r.run_id, r.checkpoint, r.age_seconds) for r in found) == sorted(
        expected(run, config) for (run, config), _ in groupby(history, lambda x: x[:2]))


def test_repair_drops_copies_and_fills_gaps(spark, sf0001):
    before = sync.table(spark, sf0001, "warehouse_events")
    after = sync.warehouse_repair(spark, sf0001)
    held = {(r.tenant, r.stream, r.name) for r in before.select("tenant", "stream", "name").collect()}
    log = {(r.tenant, r.stream, r.entry_id) for r in sync.log_entries(spark, sf0001).select("tenant", "stream", "entry_id").collect()}

    def order(name):
        return tuple(map(int, name.split("-")))

    top = {}
    for tenant, stream, name in held:
        top[tenant, stream] = max(top.get((tenant, stream), (0, 0)), order(name))
    wanted = held | {k for k in log if k[:2] in top and order(k[2]) <= top[k[:2]]}
    assert sorted((r.tenant, r.stream, r.name) for r in after.collect()) == sorted(wanted)
    report = repair.repair_report(before, after).agg(F.sum("copies_dropped"), F.sum("entries_added")).first()
    assert tuple(report) == (before.count() - len(held), len(wanted - held))


def test_scheduled_syncs_continue_and_survive_a_failure(spark, sf0001, scratch):
    ticks = (at(24), at(24), at(30))
    rows = sync.sync_all_configs(spark, sf0001, ticks, f"{scratch}/targets", f"{scratch}/runs").collect()
    site = [r for r in rows if r.config_name == "Site Record"]
    assert len(rows) == 15 and [r.status for r in site] == ["Completed", "Skipped", "Completed"]
    assert site[0].checkpoint == site[1].checkpoint < site[2].checkpoint
    stored = spark.read.parquet(f"{scratch}/targets/site_records")
    assert stored.count() == sum(r.inserted for r in site)
    # made up for this test: a target that lacks the source's columns
    spark.range(1).write.parquet(f"{scratch}/broken/usage_reports")
    broken = sync.sync_all_configs(spark, sf0001, (at(30),), f"{scratch}/broken", f"{scratch}/broken-runs").collect()
    status = {r.config_name: r.status for r in broken}
    assert status["Usage Report"] == "Failed" and status["Site Record"] == "Completed"
