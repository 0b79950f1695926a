"""Warehouse tables and the loads into them: no shuffle of the table, late rows, failures and repeated micro-batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from signalyard.operators import sync
from signalyard.operators.warehouse import Warehouse, new_rows
from signalyard.plans import sync as sync_plans
from signalyard.plans.common import COLLECTOR_TENANT, EVENTS_STREAM
from signalyard.streaming import logs
from signalyard.streaming.common import run_available

UTC = dt.timezone.utc
ENTRY = "tenant string, stream string, entry_id string, data map<string,string>"


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_finding_new_rows_never_moves_the_table(spark, scratch):
    rows = spark.range(2000).selectExpr("concat('t', id % 3) AS tenant", "cast(id AS string) AS name", "id AS v")
    table = Warehouse(spark, f"{scratch}/w", ("tenant", "name")).create(rows, buckets=4)
    assert table.write(rows.where("v < 1500"), "a") == 1500
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = new_rows(rows, table.rows(), ["tenant", "name"])
        plan = executed_plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found.count() == 500
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    assert "Bucketed: true" in lines[scan]
    depth = lines[scan].index("FileScan")
    above = [line for line in lines[:scan] if len(line) - len(line.lstrip(" :+-")) < depth]
    join = max(i for i, line in enumerate(above) if "Join" in line)
    assert not any("Exchange" in line for line in above[join:])


def test_a_repeated_load_replaces_itself_and_a_new_session_finds_the_table(spark, scratch):
    rows = spark.range(10).selectExpr("cast(id AS string) AS name", "id AS v")
    table = Warehouse(spark, f"{scratch}/w").create(rows, buckets=2)
    assert table.add_new(rows.where("v < 6"), "a") == 6
    assert table.add_new(rows.where("v < 6"), "a") == 6
    assert table.add_new(rows, "b") == 4
    assert table.rows().count() == 10
    spark.sql(f"DROP TABLE {table.table}")  # forgets the table, keeps its files
    again = Warehouse(spark, f"{scratch}/w").open()
    assert again.buckets == 2 and again.rows().count() == 10
    with pytest.raises(ValueError, match="lack target columns"):
        again.write(rows.drop("v"), "c")


def test_a_load_leaves_the_others_alone_whatever_the_overwrite_mode(spark, scratch):
    rows = spark.range(10).selectExpr("cast(id AS string) AS name", "id AS v")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        table = Warehouse(spark, f"{scratch}/w").create(rows, buckets=2)
        assert table.add_new(rows.where("v < 6"), "a") == 6
        assert table.add_new(rows, "b") == 4
        assert table.add_new(rows, "b") == 4
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert table.exists() and table.loaded("a").count() == 6 and table.rows().count() == 10


def test_late_rows_within_the_lookback_are_loaded_once(spark, scratch):
    day = [dt.datetime(2026, 3, d, tzinfo=UTC) for d in range(1, 9)]
    # (name, created, committed), made up for the test
    rows = [("a", day[0], day[0]), ("b", day[2], day[2]), ("late", day[1] + dt.timedelta(hours=12), day[3]),
            ("too-late", day[0], day[4]), ("c", day[5], day[5]), ("tie", day[5], day[6]), ("never", day[5], day[7])]
    spark.createDataFrame(rows, "name string, creation timestamp, modified timestamp").selectExpr(
        "*", "'o' AS owner", "'s' AS site", "'p' AS plan", "1L AS seats", "1D AS amount", "0L AS docstatus",
        "'' AS notes").write.parquet(f"{scratch}/site_records.parquet")
    ticks = tuple(d + dt.timedelta(hours=1) for d in day[:7])
    got = sync_plans.sync_lookback(spark, scratch, ticks, dt.timedelta(days=1), f"{scratch}/w", f"{scratch}/runs").collect()
    found = {r.name: (r.loaded_at and r.loaded_at.astimezone(UTC), r.late) for r in got}
    assert found == {"a": (ticks[0], False), "b": (ticks[2], False), "late": (ticks[3], True), "too-late": (None, False),
                     "c": (ticks[5], False), "tie": (ticks[6], False), "never": (None, False)}
    runs = sync.RunLog(spark, f"{scratch}/runs").read()
    assert runs.agg(F.sum("inserted")).first()[0] == 5 and runs.count() == 7
    assert Warehouse(spark, f"{scratch}/w").open().rows().count() == 5


def test_lookback_matches_a_plain_search(spark, sf0001, scratch):
    rows = [(r.name, r.creation, r.modified) for r in spark.read.parquet(f"{sf0001}/site_records.parquet").collect()]
    ticks = sync_plans.NOON_TICKS[::4]
    stored, expected, reached = set(), {}, None
    for tick in ticks:
        plain = tick.astimezone().replace(tzinfo=None)
        seen = [r for r in rows if r[2] < plain]
        for name, creation, _ in seen:
            if name not in stored and (reached is None or creation >= reached[0] - dt.timedelta(days=3)):
                stored.add(name)
                expected[name] = (plain, reached is not None and (creation, name) <= reached)
        reached = max([(c, n) for n, c, _ in seen], default=reached)
    got = sync_plans.sync_lookback(spark, sf0001, ticks, dt.timedelta(days=3)).collect()
    assert {r.name: (r.loaded_at, r.late) for r in got if r.loaded_at} == expected
    assert len(got) == len(rows)


def test_a_source_that_cannot_be_read_is_a_failed_run(spark, sf0001, scratch):
    for name in ("stream_entries", "warehouse_events", "site_records", "usage_reports", "error_snapshots"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    configs = spark.read.parquet(f"{sf0001}/sync_configs.parquet")
    # a cursor column that doesn't exist, made up for the test
    wrong = F.when(F.col("source") == "Site Record", F.lit("no_such_column")).otherwise(F.col("creation_key"))
    configs.withColumn("creation_key", wrong).write.parquet(f"{scratch}/sync_configs.parquet")
    tick = dt.datetime(2026, 3, 30, tzinfo=UTC)
    got = sync_plans.sync_all_configs(spark, scratch, (tick,), f"{scratch}/targets", f"{scratch}/runs").collect()
    assert {r.config_name: r.status for r in got}["Site Record"] == "Failed"
    runs = {r.config: r for r in sync.RunLog(spark, f"{scratch}/runs").read().collect()}
    assert len(runs) == 5
    assert runs["Site Record"].status == "Failed" and "no_such_column" in runs["Site Record"].error
    assert runs["Site Record"].ended_at is not None and runs["Collector Event"].status == "Completed"


def test_a_repeated_micro_batch_keeps_its_first_record(spark, scratch):
    def land(ids, part):
        rows = [(COLLECTOR_TENANT, EVENTS_STREAM, i, {"event_name": "e"}) for i in ids]
        spark.createDataFrame(rows, ENTRY).coalesce(1).write.parquet(f"{scratch}/in/{part}")

    runs = sync.RunLog(spark, f"{scratch}/runs")

    def run():
        run_available(logs.start_sync(spark, f"{scratch}/in/*", f"{scratch}/w", runs, "1-0", f"{scratch}/checkpoint"))
        return sorted((r.run_id, r.batch_count, r.inserted, r.checkpoint) for r in runs.read().collect())

    land(["1-0", "2-0", "2-0", "3-0"], "a")
    assert run() == [(1, 2, 2, "3-0")]
    land(["3-0", "4-0"], "b")
    both = [(1, 2, 2, "3-0"), (2, 2, 1, "4-0")]
    assert run() == both
    for name in ("1", ".1.crc"):  # as if the job had stopped before its last commit
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    assert run() == both
    stored = Warehouse(spark, f"{scratch}/w").open().rows()
    assert sorted(r.name for r in stored.collect()) == ["2-0", "3-0", "4-0"]
