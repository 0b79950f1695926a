"""Warehouse sync jobs for the event log and for ordinary tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.ids import entry_id, id_after, id_ms, id_seq, parse_id
from signalyard.operators import repair
from signalyard.operators import runs as run_reports
from signalyard.operators import sync as sync_ops
from signalyard.operators.eventlog import event_view, stream_of
from signalyard.operators.warehouse import Warehouse, new_rows
from signalyard.plans.common import (
    COLLECTOR_TENANT,
    EVENT_CONFIG,
    EVENTS_STREAM,
    SOURCE_TABLES,
    TABLE_CONFIG,
    log_entries,
    sync_config,
    table,
)
from signalyard.session import new_work_folder

WAREHOUSE_COLUMNS = [
    "name", "event_name", "captured_at", "properties", "site", "user", "app",
    "received_at", "creation", "modified", "tenant", "stream",
]
EVENT_KEYS = ("tenant", "stream", "name")
NOON_TICKS = tuple(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc) for day in range(2, 31))
DAILY_TICKS = tuple(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (22, 26, 30))


def source_events(spark: SparkSession, folder: str, tenant: str = COLLECTOR_TENANT, stream: str = EVENTS_STREAM) -> DataFrame:
    """The synced stream as warehouse-shaped events with their numeric ids."""
    rows = stream_of(log_entries(spark, folder), tenant, stream)
    return event_view(rows, keep=("tenant", "stream", "id_ms", "id_seq")).select(*WAREHOUSE_COLUMNS, "id_ms", "id_seq")


def seeded_warehouse(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """A writable copy of the given warehouse table below the shared folder, in buckets of its key; returns its path."""
    target = path or new_work_folder(spark, "warehouse")
    given = table(spark, folder, "warehouse_events")
    Warehouse(spark, target, EVENT_KEYS).create(given).write(given, "given")
    return target


def sync_events(spark: SparkSession, folder: str, target_path: str | None = None, runs_path: str | None = None) -> DataFrame:
    """One incremental load of new log events into the warehouse; returns the rows it added."""
    cfg = sync_config(spark, folder, EVENT_CONFIG) or {"checkpoint": None, "enabled": True}
    target = target_path or seeded_warehouse(spark, folder)
    runs = sync_ops.RunLog(spark, runs_path or new_work_folder(spark, "sync-runs"))
    checkpoint = runs.last_checkpoint(EVENT_CONFIG) or cfg["checkpoint"]
    result = sync_ops.sync_events(
        spark, source_events(spark, folder), target, runs, EVENT_CONFIG, checkpoint, enabled=bool(cfg["enabled"])
    )
    if not result.inserted:
        return table(spark, folder, "warehouse_events").limit(0).select(*WAREHOUSE_COLUMNS)
    return Warehouse(spark, target, EVENT_KEYS).open().loaded(result.load).select(*WAREHOUSE_COLUMNS)


def sync_table(spark: SparkSession, folder: str, target_path: str | None = None, runs_path: str | None = None) -> DataFrame:
    """One incremental load of site_records into a new warehouse table; returns the target."""
    cfg = sync_config(spark, folder, TABLE_CONFIG) or {"checkpoint": None, "enabled": True}
    target = target_path or new_work_folder(spark, "site-records")
    runs = sync_ops.RunLog(spark, runs_path or new_work_folder(spark, "sync-runs"))
    checkpoint = runs.last_checkpoint(TABLE_CONFIG) or cfg["checkpoint"]
    sync_ops.sync_table(spark, table(spark, folder, "site_records"), target, runs, TABLE_CONFIG, checkpoint,
                        cfg.get("creation_key") or "creation", cfg.get("primary_key") or "name")
    return Warehouse(spark, target).open().rows()


def sync_paged(spark: SparkSession, folder: str, batch_size: int = sync_ops.DEFAULT_PAGE_ROWS) -> DataFrame:
    """The page-by-page event load; one row per page with the running total."""
    cfg = sync_config(spark, folder, EVENT_CONFIG) or {"checkpoint": None}
    target = seeded_warehouse(spark, folder)
    runs = sync_ops.RunLog(spark, new_work_folder(spark, "sync-runs"))
    return sync_ops.sync_events_paged(spark, source_events(spark, folder), target, runs, EVENT_CONFIG, cfg["checkpoint"], batch_size)


def event_batch(spark: SparkSession, folder: str, checkpoint: str | None) -> DataFrame:
    return source_events(spark, folder).where(id_after("id_ms", "id_seq", parse_id(checkpoint)))


def sync_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the next sync of each configured source with a table here; nothing is written."""
    ev = sync_config(spark, folder, EVENT_CONFIG) or {"checkpoint": None}
    batch = event_batch(spark, folder, ev["checkpoint"])
    target = table(spark, folder, "warehouse_events")
    hits = target.select(*EVENT_KEYS).dropDuplicates().withColumn("in_target", F.lit(True))
    marked = batch.join(hits, list(EVENT_KEYS), "left")
    ev_row = marked.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("in_target").isNull()).alias("inserted"),
        F.max(F.struct("id_ms", "id_seq")).alias("top"),
    )
    ev_row = ev_row.select(
        F.lit(EVENT_CONFIG).alias("config_name"), "read", "inserted",
        (F.col("read") - F.col("inserted")).alias("skipped"),
        F.lit(ev["checkpoint"]).cast("string").alias("old_checkpoint"),
        F.coalesce(entry_id(F.col("top.id_ms"), F.col("top.id_seq")), F.lit(ev["checkpoint"]).cast("string")).alias("new_checkpoint"),
    )
    tb = sync_config(spark, folder, TABLE_CONFIG) or {"checkpoint": None}
    pos = sync_ops.parse_table_checkpoint(tb["checkpoint"])
    rows = table(spark, folder, "site_records").where(sync_ops.after_table_position("creation", "name", pos))
    top = rows.agg(F.count(F.lit(1)).alias("read"), F.max(F.struct("creation", "name")).alias("top"))
    stamp = F.date_format(F.col("top.creation"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    tb_row = top.select(
        F.lit(TABLE_CONFIG).alias("config_name"), "read", F.col("read").alias("inserted"),
        F.lit(0).cast("bigint").alias("skipped"),
        F.lit(tb["checkpoint"]).cast("string").alias("old_checkpoint"),
        F.coalesce(F.concat(stamp, F.lit("|"), F.col("top.name")), F.lit(tb["checkpoint"]).cast("string")).alias("new_checkpoint"),
    )
    return ev_row.unionByName(tb_row)


def has_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync config: enabled, and whether its source holds a row after the checkpoint."""
    configs = table(spark, folder, "sync_configs").collect()
    rows = []
    for cfg in configs:
        name, enabled = cfg["config_name"], cfg["enabled"]
        if name == EVENT_CONFIG:
            # one row settles it, so copies needn't be dropped first
            log = stream_of(table(spark, folder, "stream_entries"), COLLECTOR_TENANT, EVENTS_STREAM)
            probe = log.where(id_after(id_ms("entry_id"), id_seq("entry_id"), parse_id(cfg["checkpoint"])))
        elif name == TABLE_CONFIG:
            pos = sync_ops.parse_table_checkpoint(cfg["checkpoint"])
            probe = table(spark, folder, "site_records").where(sync_ops.after_table_position("creation", "name", pos))
        else:
            probe = None
        if not enabled:
            found = False
        elif probe is None:
            found = None
        else:
            found = not probe.isEmpty()
        rows.append((name, enabled, found))
    return spark.createDataFrame(rows, "config_name string, enabled boolean, has_new boolean")


def scan_table_since(
    spark: SparkSession, folder: str, checkpoint: str | None = "config", limit: int | None = None
) -> DataFrame:
    """site_records rows after a cursor checkpoint (bare or 'cursor|key'), by creation then name."""
    if checkpoint == "config":
        cfg = sync_config(spark, folder, TABLE_CONFIG)
        checkpoint = cfg["checkpoint"] if cfg else None
    source = table(spark, folder, "site_records")
    ranked = sync_ops.scan_table_since(source, "creation", "name", sync_ops.parse_table_checkpoint(checkpoint), limit)
    return ranked.select("rank", *source.columns)


def anti_join_new_rows(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Every row of the event streams (copies kept) whose key is not in the warehouse, which stays in its buckets."""
    raw = table(spark, folder, "stream_entries").where(F.col("stream").startswith("events:"))
    batch = event_view(raw, keep=("tenant", "stream")).select(*WAREHOUSE_COLUMNS)
    target = Warehouse(spark, target_path or seeded_warehouse(spark, folder), EVENT_KEYS).open()
    return new_rows(batch, target.rows(), list(EVENT_KEYS)).select(*WAREHOUSE_COLUMNS)


def row_size_profile(spark: SparkSession, folder: str, sample_size: int = 10) -> DataFrame:
    """Bytes per row of site_records from its first rows, and rows per 256 MiB page."""
    return sync_ops.row_size_profile(table(spark, folder, "site_records"), "site_records", ["creation", "name"], sample_size)


def sync_all_configs(spark: SparkSession, folder: str, ticks: tuple[dt.datetime, ...] = DAILY_TICKS,
                     targets: str | None = None, runs_path: str | None = None) -> DataFrame:
    """Every configured sync at each tick, with its own cursor, key and stored checkpoint; one row per tick and config.

    A tick sees the source rows timed before it.  A config that fails is
    recorded as Failed and keeps its checkpoint, and the others go on.
    """
    configs = table(spark, folder, "sync_configs").distinct().orderBy("config_name").collect()  # a handful of settings
    targets = targets or new_work_folder(spark, "warehouses")
    runs = sync_ops.RunLog(spark, runs_path or new_work_folder(spark, "sync-runs"))
    if not Warehouse(spark, f"{targets}/events", EVENT_KEYS).exists():
        seeded_warehouse(spark, folder, f"{targets}/events")
    done = []
    for tick in ticks:
        for cfg in configs:
            name, source, enabled = cfg["config_name"], cfg["source"], bool(cfg["enabled"])
            checkpoint = runs.last_checkpoint(name) or cfg["checkpoint"]
            place = SOURCE_TABLES.get(source, "events")

            def seen(cfg=cfg, place=place, tick=tick) -> DataFrame:
                if place == "events":
                    return source_events(spark, folder).where(F.col("id_ms") < int(tick.timestamp() * 1000))
                return table(spark, folder, place).where(F.col(cfg["creation_key"]) < F.lit(tick))

            has_source = source == EVENT_CONFIG or source in SOURCE_TABLES
            start = (spark, seen, f"{targets}/{place}", runs, name, checkpoint)
            try:
                if place == "events":
                    result = sync_ops.sync_events(*start, enabled=enabled and has_source)
                else:
                    result = sync_ops.sync_table(*start, cfg["creation_key"], cfg["primary_key"], enabled=enabled)
            except Exception:  # recorded by the sync itself
                result = sync_ops.SyncResult("Failed", 0, 0, 0, checkpoint, "")
            done.append((tick, name, result.status, result.read, result.inserted, result.skipped, result.checkpoint))
    return spark.createDataFrame(done, "tick timestamp, config_name string, status string, read bigint, inserted bigint, "
                                       "skipped bigint, checkpoint string")


def sync_lag_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync run, the age of the oldest source row that was not yet in the warehouse."""
    log = stream_of(table(spark, folder, "stream_entries"), COLLECTOR_TENANT, EVENTS_STREAM)
    positions = []
    for cfg in table(spark, folder, "sync_configs").distinct().collect():  # a handful of settings
        if cfg["source"] == EVENT_CONFIG:
            rows, micros, seq = log, id_ms("entry_id") * 1000, id_seq("entry_id")
        elif cfg["source"] in SOURCE_TABLES:
            rows = table(spark, folder, SOURCE_TABLES[cfg["source"]])
            micros, seq = F.unix_micros(cfg["creation_key"]), F.lit(0).cast("bigint")
        else:
            continue
        positions.append(rows.select(F.lit(cfg["config_name"]).alias("config"), micros.alias("micros"), seq.alias("seq")))
    found = spark.createDataFrame([], "config string, micros bigint, seq bigint")
    for rows in positions:
        found = found.unionByName(rows)
    return run_reports.lag_by_config(table(spark, folder, "sync_runs"), found.where("micros IS NOT NULL"))


def warehouse_repair(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the repaired event table and its report to a new folder, beside the given table; returns the table."""
    target = target or new_work_folder(spark, "warehouse-repair")
    before = table(spark, folder, "warehouse_events")
    events = event_view(log_entries(spark, folder), keep=("tenant", "stream", "id_ms", "id_seq"))
    repair.repaired(before, events).write.parquet(f"{target}/events")
    after = spark.read.schema(before.schema).parquet(f"{target}/events")
    repair.repair_report(before, after).write.parquet(f"{target}/report")
    return after


def sync_lookback(spark: SparkSession, folder: str, ticks: tuple[dt.datetime, ...] = NOON_TICKS,
                  lookback: dt.timedelta = dt.timedelta(days=1), target: str | None = None,
                  runs_path: str | None = None) -> DataFrame:
    """A recurring load of site_records that also catches rows committed late; when each row was loaded, and whether late.

    A tick sees the rows committed (`modified`) before it.  It reads again what was created up to `lookback`
    before its checkpoint, so a row that shows up late within that span is loaded once, by the next tick.
    """
    source = table(spark, folder, "site_records")
    warehouse = Warehouse(spark, target or new_work_folder(spark, "site-records"))
    runs = sync_ops.RunLog(spark, runs_path or new_work_folder(spark, "sync-runs"))
    order = sync_ops.table_order("creation", "name")
    checkpoint = runs.last_checkpoint(TABLE_CONFIG)
    loads = []
    for tick in ticks:
        result = sync_ops.load_increment(warehouse, lambda tick=tick: source.where(F.col("modified") < F.lit(tick)), order, runs,
                                         TABLE_CONFIG, checkpoint, lookback=lookback)
        stored = sync_ops.parse_table_checkpoint(checkpoint)
        loads.append((result.load, tick, stored and stored.cursor, stored and stored.key))
        checkpoint = result.checkpoint
    times = spark.createDataFrame(loads, "load string, loaded_at timestamp, reached timestamp, reached_name string")
    if not warehouse.exists():
        warehouse.create(source)
    behind = (F.col("creation") < F.col("reached")) | (
        (F.col("creation") == F.col("reached")) & (F.col("name") <= F.col("reached_name")))
    loaded = warehouse.with_loads().join(F.broadcast(times), "load").select(
        "name", "loaded_at", F.coalesce(behind, F.lit(False)).alias("late"))
    return source.select("name", "creation", "modified").join(loaded, "name", "left").select(
        "name", "creation", "modified", "loaded_at", F.coalesce("late", F.lit(False)).alias("late"))
