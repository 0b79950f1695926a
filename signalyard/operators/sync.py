"""Incremental loads of the event log, or any table, into warehouse tables.

A sync reads the source rows after its checkpoint, keeps those whose key is
not yet in the target (an anti-join, so a replay after a crash inserts
nothing twice), appends them by column name, and only then records the run
and its new checkpoint.  The new checkpoint is the greatest position of the
whole batch, skipped rows included, and is fixed before the write so a growing
source cannot move it past unwritten rows.

Rows can be committed late, with a position before the checkpoint.  With a
`lookback` a sync reads that much of the source before its checkpoint again, and the
anti-join leaves only the late rows of it.

Positions are typed pairs: (id_ms, id_seq) for the log, (cursor, key) for
tables.  A bare cursor value means "strictly after that cursor".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.functions.ids import entry_id, id_after, parse_id
from signalyard.operators.ordering import global_rank, id_bucket
from signalyard.operators.warehouse import Warehouse, new_load
from signalyard.session import table_exists

PAGE_BYTES = 256 * 1024 * 1024  # a page holds this many bytes of rows
DEFAULT_PAGE_ROWS = 1000

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("config", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_count", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("batch_size", T.LongType()),
    ]
)


# positions ---------------------------------------------------------------
@dataclass(frozen=True)
class TablePosition:
    """A table checkpoint: a cursor value and, once stored by a sync, the key at it."""

    cursor: dt.datetime
    key: str | None = None

    def text(self) -> str:
        stamp = self.cursor.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return stamp if self.key is None else f"{stamp}|{self.key}"


def parse_table_checkpoint(text: str | None) -> TablePosition | None:
    """'YYYY-MM-DD HH:MM:SS[.f]' (UTC) or that text, '|', and a key."""
    if text is None:
        return None
    stamp, sep, key = text.partition("|")
    value = dt.datetime.fromisoformat(stamp.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return TablePosition(value, key if sep else None)


def after_table_position(cursor: str, key: str, pos: TablePosition | None) -> Column:
    """Rows after a table position: cursor > c, or cursor = c and key > k for a stored pair."""
    if pos is None:
        return F.lit(True)
    c = F.lit(pos.cursor).cast("timestamp")
    if pos.key is None:
        return F.col(cursor) > c
    return (F.col(cursor) > c) | ((F.col(cursor) == c) & (F.col(key) > F.lit(pos.key)))


@dataclass(frozen=True)
class Order:
    """How a source's rows follow one another: its position columns, and the filter for rows after a checkpoint."""

    columns: tuple[str, str]
    after: Callable[[str | None], Column]
    since: Callable[[str, dt.timedelta], Column]
    text: Callable[[Row], str]
    helpers: tuple[str, ...] = ()  # columns that only serve the order and aren't loaded


def log_order() -> Order:
    """Log entries by the numbers of their id."""
    def since(checkpoint: str, lookback: dt.timedelta) -> Column:
        return F.col("id_ms") >= parse_id(checkpoint)[0] - int(lookback.total_seconds() * 1000)

    return Order(("id_ms", "id_seq"), lambda checkpoint: id_after("id_ms", "id_seq", parse_id(checkpoint)), since,
                 lambda top: f"{top['id_ms']}-{top['id_seq']}", ("id_ms", "id_seq"))


def table_order(cursor: str, key: str) -> Order:
    """Table rows by a time column, then by key."""
    def since(checkpoint: str, lookback: dt.timedelta) -> Column:
        return F.col(cursor) >= F.lit(parse_table_checkpoint(checkpoint).cursor - lookback).cast("timestamp")

    return Order((cursor, key), lambda checkpoint: after_table_position(cursor, key, parse_table_checkpoint(checkpoint)),
                 since, lambda top: TablePosition(top[cursor], top[key]).text())


def scan_table_since(
    source: DataFrame, cursor: str, key: str, checkpoint: TablePosition | None, limit: int | None = None
) -> DataFrame:
    """Rows after the checkpoint ordered by cursor then key (byte order), ranked from 1."""
    rows = source.where(after_table_position(cursor, key, checkpoint))
    order = [F.col(cursor), F.col(key)]
    bucket = F.floor(F.unix_micros(cursor) / F.lit(60_000_000)).cast("bigint")
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
    return global_rank(rows, bucket, order)


# run records ---------------------------------------------------------------
class RunLog:
    """Run history (one row per batch) at `path`, each run under the name of its load.

    A run that is recorded again under the same name replaces its record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame:
        schema = T.StructType([*RUN_SCHEMA.fields, T.StructField("load", T.StringType())])
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._stored().select(*RUN_SCHEMA.names)

    def run_id(self, load: str) -> int:
        """The number of a run: the one it was recorded under before, or the next."""
        own = F.max(F.when(F.col("load") == load, F.col("run_id")))
        known, top = self._stored().agg(own, F.max("run_id")).first()
        return known or (top or 0) + 1

    def record(self, rows: list[dict], load: str) -> None:
        full = [{f.name: r.get(f.name) for f in RUN_SCHEMA.fields} for r in rows]
        self.write(self.spark.createDataFrame(full, RUN_SCHEMA), load)

    def write(self, rows: DataFrame, load: str) -> None:
        """Record a run's batches from a frame; columns it lacks are null."""
        known = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in RUN_SCHEMA if f.name not in rows.columns})
        known.select(*RUN_SCHEMA.names, F.lit(load).alias("load")).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("load").parquet(self.path)

    def of(self, load: str) -> DataFrame:
        return self._stored().where(F.col("load") == load).select(*RUN_SCHEMA.names)

    def last_checkpoint(self, config: str) -> str | None:
        """The checkpoint of the latest batch of `config` that stored one."""
        done = self.read().where((F.col("config") == config) & F.col("checkpoint").isNotNull())
        top = done.agg(F.max(F.struct("run_id", "batch_id", "checkpoint")).alias("m")).first()["m"]
        return None if top is None else top["checkpoint"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# whole syncs -------------------------------------------------------------
@dataclass
class SyncResult:
    status: str
    read: int
    inserted: int
    skipped: int
    checkpoint: str | None
    load: str


def load_increment(
    target: Warehouse,
    source: Callable[[], DataFrame],
    order: Order,
    runs: RunLog,
    config: str,
    checkpoint: str | None,
    enabled: bool = True,
    lookback: dt.timedelta | None = None,
    load: str | None = None,
    batch_size: int = DEFAULT_PAGE_ROWS,
) -> SyncResult:
    """One load of a source's new rows into a warehouse table, and its run record.

    Does nothing but record a Skipped run when disabled or when no row follows
    the checkpoint.  Whatever fails, making the source included, is recorded as Failed
    with an end time, and raised again.  A run repeated under the same `load`
    replaces its rows and its record by equal ones.
    """
    load = load or new_load()
    base = {"run_id": runs.run_id(load), "config": config, "batch_id": 0, "started_at": utc_now(), "batch_size": batch_size}
    try:
        read, inserted, reached = 0, 0, checkpoint
        if enabled:
            rows = source()
            after = order.after(checkpoint)
            wanted = after if lookback is None or checkpoint is None else after | order.since(checkpoint, lookback)
            batch = rows.where(wanted)
            new_top = F.max(F.when(after, F.struct(*order.columns)))
            read, top = batch.agg(F.count(F.lit(1)), new_top).first()
            if top is not None:
                reached = order.text(top)
                # the upper end is fixed first, so rows landing during the load wait for the next run
                batch = batch.where(~order.after(reached))
        if read:
            target.create(rows.drop(*order.helpers))
            inserted = target.add_new(batch, load)
        status = "Completed" if read else "Skipped"
        runs.record([{**base, "status": status, "batch_count": read, "inserted": inserted, "skipped": read - inserted,
                      "checkpoint": reached if read else None, "ended_at": utc_now()}], load)
        return SyncResult(status, read, inserted, read - inserted, reached, load)
    except Exception as exc:
        runs.record([{**base, "status": "Failed", "batch_count": 0, "error": str(exc), "ended_at": utc_now()}], load)
        raise


def sync_events(spark: SparkSession, events: DataFrame | Callable[[], DataFrame], target_path: str, runs: RunLog, config: str,
                checkpoint: str | None, keys: tuple[str, ...] = ("tenant", "stream", "name"), **options) -> SyncResult:
    """Load log events (the event view of one stream with id_ms and id_seq) after `checkpoint` (exclusive)."""
    source = events if callable(events) else lambda: events
    return load_increment(Warehouse(spark, target_path, keys), source, log_order(), runs, config, checkpoint, **options)


def sync_table(spark: SparkSession, source: DataFrame | Callable[[], DataFrame], target_path: str, runs: RunLog, config: str,
               checkpoint: str | None, cursor: str = "creation", key: str = "name", **options) -> SyncResult:
    """Load table rows after a (cursor, key) checkpoint."""
    rows = source if callable(source) else lambda: source
    return load_increment(Warehouse(spark, target_path, (key,)), rows, table_order(cursor, key), runs, config, checkpoint, **options)


def sync_events_paged(
    spark: SparkSession, events: DataFrame, target_path: str, runs: RunLog, config: str, checkpoint: str | None,
    batch_size: int = DEFAULT_PAGE_ROWS, keys: tuple[str, ...] = ("tenant", "stream", "name"),
) -> DataFrame:
    """A load reported page by page: pages of `batch_size` ids, up to the first short one.

    Pages share no keys, so one anti-join serves them all and each page's figures come from an aggregate.
    Returns the run's pages with the running total.
    """
    load, started = new_load(), utc_now()
    run_id = runs.run_id(load)
    batch = events.where(id_after("id_ms", "id_seq", parse_id(checkpoint)))
    ranked = global_rank(batch, id_bucket(), [F.col("id_ms"), F.col("id_seq")], "position")
    target = Warehouse(spark, target_path, keys).create(batch.drop("id_ms", "id_seq"))
    target.add_new(batch, load)
    new = target.loaded(load).select(*keys).withColumn("new", F.lit(True))
    page = F.floor((F.col("position") - 1) / batch_size).cast("bigint")
    full = ranked.join(new, list(keys), "left").groupBy(page.alias("batch_id")).agg(
        F.count(F.lit(1)).alias("batch_count"), F.count_if("new").alias("inserted"),
        F.max(F.struct("id_ms", "id_seq")).alias("top"))
    # an empty page ends the run when the last one was full
    last = full.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("last"), F.coalesce(F.sum("batch_count"), F.lit(0)).alias("read"))
    empty = last.where(F.col("read") % batch_size == 0).select(
        (F.col("last") + 1).alias("batch_id"), F.lit(0).cast("bigint").alias("batch_count"),
        F.lit(0).cast("bigint").alias("inserted"), F.lit(None).cast("struct<id_ms:bigint,id_seq:bigint>").alias("top"))
    so_far = Window.orderBy("batch_id")
    reached = F.max("top").over(so_far)
    pages = full.unionByName(empty).select(
        "batch_id", "batch_count", "inserted", (F.col("batch_count") - F.col("inserted")).alias("skipped"),
        F.coalesce(entry_id(reached["id_ms"], reached["id_seq"]), F.lit(checkpoint)).alias("checkpoint"),
        F.sum("inserted").over(so_far).alias("total_inserted"))
    record = pages.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(config).alias("config"),
                          F.lit("Completed").alias("status"), "*", F.lit(started).alias("started_at"),
                          F.lit(utc_now()).alias("ended_at"), F.lit(batch_size).cast("bigint").alias("batch_size"))
    runs.write(record, load)
    return runs.of(load).select(*pages.columns[:5], F.sum("inserted").over(so_far).alias("total_inserted"))


# sizing ----------------------------------------------------------------------
def row_width(df: DataFrame) -> Column:
    """Bytes of a row: UTF-8 bytes of strings, 8 for numbers and timestamps, 0 for null."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, T.BinaryType):
            parts.append(F.coalesce(F.length(c), F.lit(0)))
        else:
            parts.append(F.when(c.isNull(), F.lit(0)).otherwise(F.lit(8)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def row_size_profile(source: DataFrame, name: str, order: list[str], sample_size: int = 10) -> DataFrame:
    """Mean bytes per row of the first `sample_size` rows (truncated), and rows per 256 MiB page."""
    sample = source.orderBy(*order).limit(sample_size)
    stats = sample.agg(F.count(F.lit(1)).alias("sample_rows"), F.floor(F.avg(row_width(source))).cast("bigint").alias("row_size"))
    return stats.where("sample_rows > 0").select(
        F.lit(name).alias("source"),
        "sample_rows",
        "row_size",
        F.greatest(F.floor(F.lit(PAGE_BYTES) / F.col("row_size")), F.lit(1)).cast("bigint").alias("rows_per_page"),
    )


def log_position_text(ms: Column, seq: Column) -> Column:
    return entry_id(ms, seq)
