"""Streaming jobs over restarts and repeats: made-up requests and entries, landed in several steps."""

import os

from signalyard.operators.eventlog import EventLog
from signalyard.streaming import ingest
from signalyard.streaming.common import run_available

SINGLE = ("request_id bigint, client string, received_at timestamp, event_name string, captured_at string, site string, "
          "app string, user string, properties string")


def land(spark, folder, part, ids):
    rows = [(i, "c", "e" if i % 4 else "", "2026-03-05T09:00:00Z", "s", "a", None, "{}", f"2026-03-05 10:00:0{i % 7}.123456") for i in ids]
    columns = SINGLE.replace("received_at timestamp, ", "") + ", at string"
    spark.createDataFrame(rows, columns).selectExpr(
        "request_id", "client", "cast(at AS timestamp) AS received_at", "event_name", "captured_at", "site", "app", "user",
        "properties").coalesce(1).write.parquet(f"{folder}/single/{part}")


def test_repeated_requests_count_once_without_reading_earlier_outcomes(spark, scratch):
    spark.createDataFrame([(1, "c", None, '[{"event_name": "b", "captured_at": "2026-03-05"}, 5]')],
                          "request_id bigint, client string, at string, events string").selectExpr(
        "request_id", "client", "timestamp'2026-03-05 10:00:01' AS received_at", "events").write.parquet(f"{scratch}/bulk/a")

    def run(outcomes):
        ingest.run_ingest_until_caught_up(spark, single_dir=f"{scratch}/single/*", bulk_dir=f"{scratch}/bulk/*",
                                          outcomes_path=f"{scratch}/{outcomes}", log_path=f"{scratch}/log",
                                          checkpoint=f"{scratch}/checkpoint")
        rows = ingest.ingest_outcomes(spark, f"{scratch}/{outcomes}").collect()
        return rows, sorted((r.endpoint, r.request_id, r.pos, r.accepted) for r in rows)

    land(spark, scratch, "a", [1, 2, 3, 4, 2])
    _, first = run("one")
    assert first == [("bulk", 1, 0, True), ("bulk", 1, 1, False)] + [("single", i, 0, i != 4) for i in (1, 2, 3, 4)]
    land(spark, scratch, "b", [3, 5, 9, 1, 9])
    # other outcomes: nothing that the first run wrote there can be read now
    rows, second = run("two")
    assert second == [("single", 5, 0, True), ("single", 9, 0, True)]
    for name in ("1", ".1.crc"):  # as if the job had stopped before its last commit
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    again, third = run("two")
    assert third == second
    assert {(r.request_id, r.entry_id) for r in again} == {(r.request_id, r.entry_id) for r in rows}
    log = EventLog(spark, f"{scratch}/log").raw().collect()
    assert len(log) == len({r.entry_id for r in log}) == 6
    times = sorted((r.id_ms, r.id_seq, r.data["received_at"]) for r in log)
    assert [t for *_, t in times] == sorted(t for *_, t in times)


def test_a_micro_batch_passes_the_state_store_once_for_each_endpoint(spark, scratch):
    spark.createDataFrame([], "request_id bigint, client string, received_at timestamp, events string").write.parquet(f"{scratch}/bulk/a")
    land(spark, scratch, "a", [*range(1, 41), 7])
    query = ingest.start_ingest(spark, single_dir=f"{scratch}/single/*", bulk_dir=f"{scratch}/bulk/*",
                                outcomes_path=f"{scratch}/outcomes", log_path=f"{scratch}/log", checkpoint=f"{scratch}/checkpoint")
    run_available(query)
    assert sum(state.numRowsUpdated for step in query.recentProgress for state in step.stateOperators) <= 2 * 40
