"""Small hand-built inputs for the rules that the tables exercise only loosely."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard.functions.ids import id_ms, id_seq
from signalyard.functions.sizes import size_label
from signalyard.functions.times import parse_client_time
from signalyard.operators import applog, ingest, sync, warehouse
from signalyard.operators.eventlog import EventLog, distinct_entries, event_view, pack_rows, scan_since

UTC = dt.timezone.utc


def test_time_forms(spark):
    texts = [
        ("2025-01-01 10:00:00+05:30", dt.datetime(2025, 1, 1, 4, 30), True),
        ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10, 0), True),
        (" 2025-01-01T10:00 ", dt.datetime(2025, 1, 1, 10, 0), False),
        ("2025-01-01", dt.datetime(2025, 1, 1), False),
        ("2025-01-01 10:00:00.5-07:00", dt.datetime(2025, 1, 1, 17, 0, 0, 500000), True),
        ("2026-13-01 10:00:00", None, None),
        ("2025-04-31 10:00:00", None, None),
        ("2025-01-01 25:00:00", None, None),
        ("Jan 5 2025", None, None),
        ("1741168800", None, None),
        ("   ", None, None),
        ("yesterday", None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    rows = df.select("t", parse_client_time("t").alias("p")).collect()
    got = {r["t"]: (r["p"]["ts"], r["p"]["zoned"]) for r in rows}
    for text, expected, zoned in texts:
        ts, z = got[text]
        if expected is None:
            assert ts is None and z is None, text
        else:
            assert ts.astimezone(UTC).replace(tzinfo=None) == expected, text
            assert z is zoned, text


def test_naive_time_follows_zone(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00",), ("2025-01-01 10:00:00Z",)], "t string")
    got = [r[0] for r in df.select(parse_client_time("t", "Asia/Kolkata")["ts"]).collect()]
    assert got[0].astimezone(UTC).hour == 4 and got[1].astimezone(UTC).hour == 10


def test_size_labels(spark):
    df = spark.createDataFrame([(None,), (1023,), (1024,), (1152,), (2**40,)], "n bigint")
    labels = [r[0] for r in df.select(size_label("n")).collect()]
    assert labels == ["N/A", "1023 B", "1.00 KB", "1.12 KB", "1024.00 GB"]


def test_ids_order_by_numbers(spark):
    df = spark.createDataFrame([("t", "s", "5-9", {}), ("t", "s", "5-10", {}), ("t", "s", "5-10", {})],
                               "tenant string, stream string, entry_id string, data map<string,string>")
    entries = distinct_entries(df)
    assert entries.count() == 2
    top = entries.orderBy(F.desc("id_ms"), F.desc("id_seq")).first()["entry_id"]
    assert top == "5-10"
    assert df.select(id_ms(F.lit("5-010")), id_seq(F.lit("5-010"))).first() == (5, 10)


def test_checkpoint_scan_is_inclusive(spark):
    rows = [("t", "s", f"{i}-0", {"event_name": "e"}) for i in range(1, 6)]
    entries = distinct_entries(spark.createDataFrame(rows, "tenant string, stream string, entry_id string, data map<string,string>"))
    assert scan_since(entries, "t", "s", (3, 0)).count() == 3
    assert scan_since(entries, "t", "s", (3, 0), inclusive=False).count() == 2


def test_validation_messages(spark):
    # made-up requests for the test
    rows = [(1, None, None), (2, "", "2025-01-01"), (3, "x", ""), (4, "   ", "2025-01-01"), (5, "x", "junk")]
    df = spark.createDataFrame(
        [(r, "c", dt.datetime(2025, 1, 1, tzinfo=UTC), n, t, None, None, None, None) for r, n, t in rows],
        "request_id bigint, client string, received_at timestamp, event_name string, captured_at string, "
        "site string, app string, user string, properties string",
    )
    got = {r["request_id"]: r["error"] for r in ingest.ingest_single(df).collect()}
    assert got[1] == "Missing required fields: event_name, captured_at"
    assert got[2] == "Missing required fields: event_name"
    assert got[3] == "Missing required fields: captured_at"
    assert got[4] is None
    assert got[5] == "Invalid captured_at"


def test_bulk_bodies(spark):
    # made-up bulk bodies for the test
    good = '{"event_name": "a", "captured_at": "2025-01-01T00:00:00Z", "properties": {"k": [1, 2]}}'
    bodies = [
        (1, f'[{good}, 5, {{"event_name": "b"}}, null, "text"]'),
        (2, '{"event_name": "a"}'),
        (3, "[]"),
        (4, ""),
        (5, "[1,"),
    ]
    df = spark.createDataFrame(
        [(r, "c", dt.datetime(2025, 1, 1, tzinfo=UTC), b) for r, b in bodies],
        "request_id bigint, client string, received_at timestamp, events string",
    )
    rows = ingest.split_bulk(df).orderBy("request_id", "pos").collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    first = by_req[1]
    assert [r["pos"] for r in first] == [0, 1, 2, 3, 4]
    assert first[0]["accepted"] and first[0]["properties"].replace(" ", "") == '{"k":[1,2]}'
    assert [r["error"] for r in first[1:]] == [
        "Event must be an object", "Missing required fields: captured_at", "Event must be an object", "Event must be an object",
    ]
    assert 3 not in by_req
    for rid in (2, 4, 5):
        assert len(by_req[rid]) == 1 and by_req[rid][0]["pos"] is None
        assert by_req[rid][0]["error"] == "Events must be a list"


def test_anti_join_keeps_duplicates_and_null_keys(spark):
    batch = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    target = spark.createDataFrame([(1,), (None,)], "k bigint")
    got = sorted((r["k"] is None, r["k"] or 0) for r in warehouse.new_rows(batch, target, ["k"]).collect())
    assert got == [(False, 2), (False, 2), (True, 0)]


def test_pack_and_unpack_round_trip(spark):
    df = spark.createDataFrame(
        [("a", 40.3, 2.0, 7, dt.datetime(2026, 3, 5, 10, 0, 0, 120000, tzinfo=UTC), "", None)],
        "name string, x double, y double, n bigint, t timestamp, e string, z string",
    )
    data = pack_rows(df, "name").first()["data"]
    assert data == {"x": "40.3", "y": "2.0", "n": "7", "t": "2026-03-05 10:00:00.12", "e": ""}


LOG_TEXT = (
    "orphan line\n"
    "2025-01-01 10:00:00,001 INFO collector Created table\n"
    "2025-01-01 10:00:01,002 [ERROR]: sync failed\n"
    "ValueError: bad\n"
    "Traceback (most recent call last):\n"
    "2025-01-01 10:00:02,003 CRITICAL disk full\n"
    "2025-01-01 10:00:03,004 DEBUG\n"
    "2025-01-01 10:00:04,005 WARNING collector sleep ended\n"
)


@pytest.fixture()
def log_file(spark):
    content = LOG_TEXT.encode()
    return spark.createDataFrame(
        [("a.log", dt.datetime(2025, 1, 2, tzinfo=UTC), len(content), bytearray(content))],
        "path string, modified_at timestamp, length bigint, content binary",
    )


def test_log_default_mode(log_file):
    rows = applog.log_entries(log_file).orderBy("entry_no").collect()
    got = [(r["entry_no"], r["level"], r["message"]) for r in rows]
    assert got == [
        (0, "INFO", "Created table"),
        (1, "ERROR", "sync failed\nValueError: bad\nTraceback (most recent call last):"),
        (2, None, "CRITICAL disk full"),
        (3, "DEBUG", ""),
        (4, "WARNING", "sleep ended"),
    ]
    assert rows[0]["timestamp"] == "2025-01-01 10:00:00,001"


def test_log_lenient_mode(log_file):
    rows = applog.log_entries(log_file, lenient=True).orderBy("entry_no").collect()
    got = [(r["entry_no"], r["level"], r["message"]) for r in rows]
    # the logger name is stripped as a character set: 'collector ' removes leading c, o, l, e, t, r, space
    assert got == [
        (0, "INFO", "Created table"),
        (1, "ERROR", "sync failed\nValueError: bad"),
        (2, None, "nt call last):"),
        (3, None, "CRITICAL disk full"),
        (4, "DEBUG", ""),
        (5, "WARNING", "sleep ended\n"),
    ]


def test_log_rows_for_unknown_ids(spark, log_file):
    ids = spark.createDataFrame([("a.log", 1), ("a.log", 99), ("b.log", 0)], "path string, entry_no bigint")
    got = {(r["path"], r["entry_no"]): r for r in applog.lookup(applog.log_entries(log_file), ids).collect()}
    assert got[("a.log", 99)]["message"] == "" and got[("b.log", 0)]["level"] is None
    assert got[("a.log", 1)]["creation"].astimezone(UTC) == dt.datetime(2025, 1, 1, 10, 0, 1, 2000, tzinfo=UTC)


def _log(spark, scratch):
    rows = [("t1", "events:main", f"{i}-0", {"event_name": "e", "received_at": f"2025-01-01 00:00:0{i}"}) for i in range(1, 8)]
    rows += [("t1", "jobs", "1-0", {"event": "x"}), ("t2", "events:main", "3-0", {"event_name": "other"})]
    raw = spark.createDataFrame(rows, "tenant string, stream string, entry_id string, data map<string,string>")
    log = EventLog(spark, f"{scratch}/log")
    log.import_entries(raw.unionByName(raw))
    return log


def test_delete_touches_only_its_stream(spark, scratch):
    log = _log(spark, scratch)
    ids = spark.createDataFrame([(2, 0), (3, 0), (1, 0), (99, 0)], "id_ms bigint, id_seq bigint")
    log.delete("t1", "events:main", ids)
    left = {(r["tenant"], r["stream"], r["entry_id"]) for r in log.entries().collect()}
    assert ("t2", "events:main", "3-0") in left and ("t1", "jobs", "1-0") in left
    assert {e for t, s, e in left if (t, s) == ("t1", "events:main")} == {"4-0", "5-0", "6-0", "7-0"}


def test_drop_and_trim(spark, scratch):
    log = _log(spark, scratch)
    log.drop_stream("t1", "jobs")
    assert log.entries().where("stream = 'jobs'").count() == 0
    changed = log.trim(3, protect={("t1", "events:main"): "2-0"})
    assert changed == [("t1", "events:main")]
    kept = sorted(r["entry_id"] for r in log.entries().where("tenant = 't1'").collect())
    assert kept == ["3-0", "4-0", "5-0", "6-0", "7-0"]
    log.trim(3)
    kept = sorted(r["entry_id"] for r in log.entries().where("tenant = 't1'").collect())
    assert kept == ["5-0", "6-0", "7-0"]
    assert log.entries().where("tenant = 't2'").count() == 1


def test_sync_rerun_and_recovery(spark, scratch):
    rows = [("t", "events:main", f"{i}-0", {"event_name": "e", "captured_at": "2025-01-01", "received_at": "2025-01-01 00:00:00"})
            for i in range(1, 11)]
    entries = distinct_entries(spark.createDataFrame(rows, "tenant string, stream string, entry_id string, data map<string,string>"))
    events = event_view(entries, keep=("tenant", "stream", "id_ms", "id_seq"))
    runs = sync.RunLog(spark, f"{scratch}/runs")
    first = sync.sync_events(spark, events, f"{scratch}/wh", runs, "cfg", "4-0")
    assert (first.read, first.inserted, first.checkpoint) == (6, 6, "10-0")
    again = sync.sync_events(spark, events, f"{scratch}/wh", runs, "cfg", "4-0")
    assert (again.read, again.inserted, again.skipped) == (6, 0, 6)
    assert spark.read.parquet(f"{scratch}/wh").count() == 6
    assert sync.sync_events(spark, events, f"{scratch}/wh", runs, "cfg", "10-0").status == "Skipped"
    assert runs.last_checkpoint("cfg") == "10-0"


def test_table_sync_splits_agree(spark, scratch):
    stamp = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(f"n{i:02d}", stamp + dt.timedelta(minutes=i // 3)) for i in range(12)]
    src = spark.createDataFrame(rows, "name string, creation timestamp")
    runs = sync.RunLog(spark, f"{scratch}/runs")
    first = sync.sync_table(spark, src.where("name < 'n05'"), f"{scratch}/t", runs, "c", None)
    second = sync.sync_table(spark, src, f"{scratch}/t", runs, "c", first.checkpoint)
    assert first.inserted + second.inserted == 12
    assert spark.read.parquet(f"{scratch}/t").count() == 12


def _requests(spark, folder, ids, at="2026-03-05 10:00:00"):
    """Landed single requests, made up for the test."""
    rows = [(i, "c", "app.active", "2026-03-05T09:00:00Z", "s", "a", None, "{}") for i in ids]
    columns = "request_id bigint, client string, event_name string, captured_at string, site string, app string, user string, properties string"
    spark.createDataFrame(rows, columns).selectExpr("*", f"timestamp'{at}' AS received_at").write.parquet(
        f"{folder}/event_payloads.parquet")


def test_second_batch_keeps_the_first_and_a_replay_adds_nothing(spark, scratch):
    from signalyard.operators.eventlog import EventLog
    from signalyard.plans import ingest

    _requests(spark, f"{scratch}/a", [1, 2, 3])
    _requests(spark, f"{scratch}/b", [4, 5])
    log = f"{scratch}/log"
    for part in ("a", "b"):
        ingest.append_events(spark, f"{scratch}/{part}", log_path=log).count()
    before = sorted(tuple(r) for r in EventLog(spark, log).raw().select("entry_id", "request_id").collect())
    assert [r for _, r in before] == [1, 2, 3, 4, 5]
    ingest.append_events(spark, f"{scratch}/a", log_path=log).count()
    assert sorted(tuple(r) for r in EventLog(spark, log).raw().select("entry_id", "request_id").collect()) == before


def test_ingest_of_no_requests(spark, scratch):
    from signalyard.plans import ingest

    _requests(spark, scratch, [1])
    empty = f"{scratch}/empty"
    spark.read.parquet(f"{scratch}/event_payloads.parquet").limit(0).write.parquet(f"{empty}/event_payloads.parquet")
    assert ingest.ingest_events(spark, empty).count() == 0


def test_large_stream_is_written_by_many_tasks(spark, scratch):
    from signalyard.operators.eventlog import EventLog

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "16k")
    try:
        rows = spark.range(40_000).selectExpr("'t' AS tenant", "'s' AS stream", "concat(id * 3600, '-0') AS entry_id",
                                              "map('v', sha1(cast(id AS string))) AS data")
        EventLog(spark, f"{scratch}/log").import_entries(rows)
    finally:
        spark.conf.unset(key)
    log = EventLog(spark, f"{scratch}/log").raw()
    assert log.count() == 40_000
    assert len(log.inputFiles()) > 1


def test_text_log_keeps_unusual_characters(spark):
    from signalyard.operators import applog

    text = "2026-03-05 10:00:00,000 INFO my+app one\rtwo three\r\r\n"
    files = spark.createDataFrame([("f", bytearray(text.encode()), len(text.encode()))],
                                  "path string, content binary, length bigint").selectExpr(
                                      "*", "timestamp'2026-03-05 10:00:00' AS modified_at")
    (row,) = applog.log_entries(files, logger_name="my+app").collect()
    assert (row.timestamp, row.level) == ("2026-03-05 10:00:00,000", "INFO")
    assert row.message.startswith("one\rtwo three")


def test_doubles_are_plain_decimals(spark):
    from pyspark.sql import types as T

    from signalyard.functions.text import as_text

    df = spark.createDataFrame([(12345678.5,), (0.0001,), (2.0,), (1e8,), (None,)], "x double")
    assert [r[0] for r in df.select(as_text("x", T.DoubleType())).collect()] == [
        "12345678.5", "0.0001", "2.0", "100000000.0", None]


def test_second_sync_starts_at_the_stored_checkpoint(spark, scratch, sf0001):
    from signalyard.operators.sync import RunLog
    from signalyard.plans import sync

    target, runs = sync.seeded_warehouse(spark, sf0001), f"{scratch}/runs"
    assert sync.sync_events(spark, sf0001, target, runs).count() > 0
    sync.sync_events(spark, sf0001, target, runs)
    assert [r.status for r in RunLog(spark, runs).read().orderBy("run_id").collect()] == ["Completed", "Skipped"]
