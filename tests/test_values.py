"""Single jobs against plain Python over the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard.operators import analytics
from signalyard.operators import applog as log_lines
from signalyard.operators import ingest as ingest_ops
from signalyard.operators import monitor as monitor_ops
from signalyard.plans import applog, eventlog, ingest, reports, sync
from signalyard.plans.common import COLLECTOR_TENANT, EVENT_CONFIG, EVENTS_STREAM, TABLE_CONFIG, table

UTC = dt.timezone.utc


def order(entry_id):
    return tuple(map(int, entry_id.split("-")))


@pytest.fixture(scope="module")
def main_stream(spark, sf0001):
    rows = table(spark, sf0001, "stream_entries").where((F.col("tenant") == COLLECTOR_TENANT) & (F.col("stream") == EVENTS_STREAM))
    return {r.entry_id: r.data for r in rows.collect()}


def test_scan_table_since(spark, sf0001):
    rows = table(spark, sf0001, "site_records").collect()
    middle = sorted((r.creation, r.name) for r in rows)[len(rows) // 2]
    bare = f"{middle[0].astimezone(UTC):%Y-%m-%d %H:%M:%S.%f}"
    for checkpoint, after in ((None, lambda r: True), (bare, lambda r: r.creation > middle[0]),
                              (f"{bare}|{middle[1]}", lambda r: (r.creation, r.name) > middle)):
        expected = [r.name for r in sorted(rows, key=lambda r: (r.creation, r.name)) if after(r)]
        got = {r.rank: r.name for r in sync.scan_table_since(spark, sf0001, checkpoint).collect()}
        assert [got[i] for i in sorted(got)] == expected and sorted(got) == list(range(1, len(expected) + 1))
    assert sync.scan_table_since(spark, sf0001, None, limit=7).count() == 7


def test_latest_and_single_events(spark, sf0001, main_stream):
    newest = sorted(main_stream, key=order, reverse=True)
    got = eventlog.latest_events(spark, sf0001, n=25).orderBy("rank").collect()
    assert [(r.name, r.event_name) for r in got] == [(i, main_stream[i].get("event_name")) for i in newest[:25]]
    assert eventlog.latest_events(spark, sf0001).count() == len(newest)
    found = eventlog.lookup_event(spark, sf0001, [newest[3], newest[-1], "1-0"]).collect()
    assert {r.name: r.site for r in found} == {i: main_stream[i].get("site") for i in (newest[3], newest[-1])}


def test_row_size_profile(spark, sf0001):
    first = sorted(table(spark, sf0001, "site_records").collect(), key=lambda r: (r.creation, r.name))[:10]
    sizes = [sum(0 if v is None else len(v.encode()) if isinstance(v, str) else 8 for v in r) for r in first]
    (row,) = sync.row_size_profile(spark, sf0001).collect()
    assert (row.sample_rows, row.row_size) == (10, sum(sizes) // 10)
    assert row.rows_per_page == 2**28 // row.row_size


def test_log_counts_and_pages(spark, sf0001):
    files = table(spark, sf0001, "log_files")
    entries = log_lines.log_entries(files)
    assert "Exchange" not in entries._jdf.queryExecution().executedPlan().toString()
    rows = entries.collect()
    errors = [r for r in rows if r.level == "ERROR"]
    assert applog.applog_count(spark, sf0001, "ERROR").first().entries == len(errors)
    newest = sorted(errors, key=lambda r: (r.modified_at, r.path, r.entry_no), reverse=True)
    page = log_lines.page(entries, "ERROR", start=5, page_length=10).orderBy("rank").collect()
    assert [(r.rank, r.path, r.entry_no) for r in page] == [(i + 1, r.path, r.entry_no) for i, r in enumerate(newest)][5:15]


def test_lines_of_odd_files(spark):
    # file contents made up for the test
    contents = {"empty": b"", "blank": b"\n\n", "ends": b"a\r\nb\r\r\n", "open": b"a\nb", "bad": b"\xff x\n"}
    files = spark.createDataFrame([(k, len(v), bytearray(v)) for k, v in contents.items()],
                                  "path string, length bigint, content binary").withColumn("modified_at", F.current_timestamp())
    found = {}
    for r in log_lines.file_lines(files).orderBy("path", "line_no").collect():
        found.setdefault(r.path, []).append(r.line)
    assert found == {"blank": ["", ""], "ends": ["a", "b\r"], "open": ["a", "b"], "bad": ["� x"]}


def test_has_new_rows(spark, sf0001, scratch, main_stream):
    last = max(main_stream, key=order)
    configs = table(spark, sf0001, "sync_configs")

    def found(checkpoint, enabled=True):
        at = {EVENT_CONFIG: checkpoint, TABLE_CONFIG: "2999-01-01 00:00:00"}
        rows = [(*r[:1], enabled, *r[2:5], at.get(r.config_name), *r[6:]) for r in configs.collect()]
        folder = f"{scratch}/{checkpoint}-{enabled}"
        spark.createDataFrame(rows, configs.schema).write.parquet(f"{folder}/sync_configs.parquet")
        for name in ("stream_entries", "site_records"):
            table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
        return {r.config_name: r.has_new for r in sync.has_new_rows(spark, folder).collect()}

    ms, seq = order(last)
    assert found(f"{ms}-{seq}")[EVENT_CONFIG] is False
    before = found(f"{ms - 1}-0")
    assert before[EVENT_CONFIG] is True and before[TABLE_CONFIG] is False and before["Usage Report"] is None
    assert set(found(None, enabled=False).values()) == {False}


def test_a_silent_stream_is_an_anomaly(spark):
    hour = 3_600_000
    # ten entries an hour for ten days; one stream stops a day before the other
    rows = spark.range(240).selectExpr("id AS h", "explode(array('quiet', 'busy')) AS stream").where("stream = 'busy' OR h < 216")
    entries = rows.selectExpr("'t' AS tenant", "stream", f"h * {hour} AS ms", "explode(sequence(0, 9)) AS id_seq").selectExpr(
        "tenant", "stream", "concat(ms, '-', id_seq) AS entry_id", "map('v', 'x') AS data", "ms AS id_ms", "cast(id_seq AS bigint) AS id_seq")
    found = monitor_ops.volume_anomalies(entries).collect()
    assert {(r.stream, r.kind, r.entries) for r in found} == {("quiet", "drop", 0)} and len(found) == 24


def test_reports_check_a_capture_time_once_a_row(spark, sf0001):
    for report in (reports.clock_skew_events, reports.top_sites, reports.property_key_profile, reports.site_activity_gaps):
        plan = report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        checks = [line.count("RLIKE(") + line.count(" RLIKE ") for line in plan.splitlines()]
        assert max(checks) == 1, report.__name__


def test_reports_parse_the_properties_of_an_event_once(spark):
    # heartbeats made up for the test
    events = spark.range(4).selectExpr(
        "'single' AS endpoint", "id AS request_id", "0 AS pos", "timestamp_seconds(id) AS received_at", "timestamp_seconds(id) AS captured_at",
        "'app_heartbeat' AS event_name", "'a.example' AS site", "'books' AS app",
        """CASE id WHEN 3 THEN '{"app_version": "9"} x' ELSE concat('{"app_version": "', id div 2, '"}') END AS properties""")
    for report in (analytics.version_history, analytics.property_keys, analytics.last_seen):
        assert report(events)._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1, report.__name__
    assert {(r.app_version, r.heartbeats) for r in analytics.version_history(events).collect()} == {("0", 2), ("1", 1)}
    assert [(r.prop_key, r.events, r.of_events) for r in analytics.property_keys(events).collect()] == [("app_version", 3, 3)]


def test_appended_events_are_returned_from_the_log(spark, scratch, sf0001):
    got = ingest.append_events(spark, sf0001, log_path=f"{scratch}/log")
    assert got.inputFiles() and all("/log/" in f for f in got.inputFiles())
    columns = ["request_id", "event_name", "captured_at", "site", "app", "user", "properties", "received_at"]
    accepted = ingest_ops.ingest_single(table(spark, sf0001, "event_payloads")).where("accepted").select(*columns)
    assert sorted(map(repr, got.select(*columns).collect())) == sorted(map(repr, accepted.collect()))


def test_small_bulk_requests_are_split_in_many_tasks(spark):
    bulk = spark.range(64).selectExpr("id AS request_id", "'192.0.2.1' AS client", "timestamp_seconds(id) AS received_at", "'[{}]' AS events")
    rows = ingest_ops.split_bulk(bulk).select("error", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 64 and len({r.task for r in rows}) > 4
