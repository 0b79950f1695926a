"""Streaming jobs over the event log: hourly statistics, consumption and warehouse sync."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.ids import id_ms, id_seq
from signalyard.functions.sizes import entry_bytes
from signalyard.operators import sync as sync_ops
from signalyard.operators.eventlog import ENTRY_KEY, event_view
from signalyard.operators.ingest import REQUIRED_FIELDS, missing_error, missing_fields
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming.common import query_id, read_or_empty, run_available, write_epoch

SEEN_SCHEMA = "tenant string, stream string, entry_id string, hour timestamp, size_bytes bigint"


def entry_stream(spark: SparkSession, entries_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["stream_entries"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(entries_dir)


def _start(frame: DataFrame, each, checkpoint: str, available_now: bool):
    writer = frame.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# hourly statistics ---------------------------------------------------------
def start_stream_stats(
    spark: SparkSession, entries_dir: str, out: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    """Hourly entry counts and bytes per stream, each entry counted once across micro-batches.

    out/seen holds one row per counted entry (the de-duplication state, pruned
    to the hours a micro-batch touches); out/hourly holds each micro-batch's
    partial counts, summed by `hourly_stats`.
    """
    seen_path, hourly_path = f"{out}/seen", f"{out}/hourly"

    def each(batch: DataFrame, epoch: int) -> None:
        hour = F.timestamp_millis(F.floor(id_ms("entry_id") / F.lit(3_600_000)).cast("bigint") * F.lit(3_600_000))
        rows = batch.dropDuplicates(ENTRY_KEY).select(
            "tenant", "stream", "entry_id", hour.alias("hour"), entry_bytes("data").alias("size_bytes")
        )
        earlier = read_or_empty(spark, seen_path, SEEN_SCHEMA + ", batch_id bigint").where(F.col("batch_id") < epoch)
        touched = rows.select("tenant", "stream", "hour").distinct()
        known = earlier.join(touched, ["tenant", "stream", "hour"], "left_semi").select(*ENTRY_KEY, "hour")
        fresh = rows.join(known, [*ENTRY_KEY, "hour"], "left_anti")
        write_epoch(fresh, seen_path, epoch)
        counted = spark.read.parquet(seen_path).where(F.col("batch_id") == epoch)
        partial = counted.groupBy("tenant", "stream", "hour").agg(
            F.count(F.lit(1)).alias("entries"), F.sum("size_bytes").alias("size_bytes")
        )
        write_epoch(partial, hourly_path, epoch)

    return _start(entry_stream(spark, entries_dir, files_per_trigger), each, checkpoint, available_now)


def hourly_stats(spark: SparkSession, out: str) -> DataFrame:
    parts = read_or_empty(
        spark, f"{out}/hourly", "tenant string, stream string, hour timestamp, entries bigint, size_bytes bigint, batch_id bigint"
    )
    return parts.groupBy("tenant", "stream", "hour").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("size_bytes").cast("bigint").alias("size_bytes")
    )


# consumption ---------------------------------------------------------------
DELIVERY_SCHEMA = "entry_id string, consumer string, delivered_at timestamp, acked_at timestamp"
BATCH_SCHEMA = "entry_id string, data map<string,string>, processed_again boolean, batch_id bigint"
PROCESSED_SCHEMA = "entry_id string, data map<string,string>, processed_again boolean, error string, handled_at timestamp"


def check_required(entries: DataFrame) -> DataFrame:
    """A handler that fails for entries without an event name or capture time."""
    fields = entries.select("entry_id", *[F.try_element_at("data", F.lit(name)).alias(name) for name in REQUIRED_FIELDS])
    return fields.select("entry_id", missing_error(missing_fields()).alias("error"))


def start_consume(
    spark: SparkSession,
    entries_dir: str,
    initial_deliveries: DataFrame,
    out: str,
    checkpoint: str,
    tenant: str = "collector-a.example",
    stream: str = "events:main",
    group: str = "default",
    consumer: str = "stream-consumer",
    handler: Callable[[DataFrame], DataFrame] | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """At-least-once processing of one stream for one consumer group, resumable.

    out/deliveries is the group's delivery state: seeded from the records
    given at start, then one delivery row (acked_at null) written before an
    entry is processed and one acknowledgement row after.  On every start,
    entries delivered but not acknowledged are processed first; entries
    already acknowledged are recorded as such and not processed again.

    `handler` does the caller's work: it takes entries (entry_id, data) and
    returns each entry_id with an `error`, null where the work succeeded.  An
    entry that failed stays pending, and is handed over again on the next start.
    """
    deliveries_path, processed_path = f"{out}/deliveries", f"{out}/processed"
    seeded = read_or_empty(spark, deliveries_path, DELIVERY_SCHEMA + ", batch_id bigint")
    if seeded.isEmpty():
        start = initial_deliveries.where(
            (F.col("tenant") == tenant) & (F.col("stream") == stream) & (F.col("consumer_group") == group)
        ).select("entry_id", "consumer", "delivered_at", "acked_at")
        write_epoch(start, deliveries_path, -1)

    def state(epoch: int | None = None) -> DataFrame:
        """Acknowledgements by entry; a replayed micro-batch leaves its own earlier ones out."""
        rows = read_or_empty(spark, deliveries_path, DELIVERY_SCHEMA + ", batch_id bigint")
        if epoch is not None:
            rows = rows.where(F.col("batch_id") != epoch)
        return rows.groupBy("entry_id").agg(F.max("acked_at").alias("acked_at"))

    def each(batch: DataFrame, epoch: int) -> None:
        entries = batch.where((F.col("tenant") == tenant) & (F.col("stream") == stream)).dropDuplicates(ENTRY_KEY)
        joined = entries.join(state(epoch), "entry_id", "left")
        marked = joined.select("entry_id", "data", F.col("acked_at").isNull().alias("processed_again"))
        write_epoch(marked, f"{out}/batch", epoch)
        this_epoch = F.col("batch_id") == epoch
        staged = read_or_empty(spark, f"{out}/batch", BATCH_SCHEMA).where(this_epoch).drop("batch_id")
        todo = staged.where("processed_again").select("entry_id", "data")
        now = F.lit(sync_ops.utc_now()).cast("timestamp")
        delivery = ["entry_id", F.lit(consumer).alias("consumer"), now.alias("delivered_at")]
        # delivery first, then the work, then the acknowledgement (which replaces this epoch's delivery rows)
        write_epoch(todo.select(*delivery, F.lit(None).cast("timestamp").alias("acked_at")), deliveries_path, epoch)
        results = handler(todo).select("entry_id", "error") if handler else todo.select(
            "entry_id", F.lit(None).cast("string").alias("error"))
        write_epoch(staged.join(results, "entry_id", "left").withColumn("handled_at", now), processed_path, epoch)
        done = read_or_empty(spark, processed_path, PROCESSED_SCHEMA + ", batch_id bigint").where(
            this_epoch & F.col("processed_again"))
        write_epoch(done.select(*delivery, F.when(F.col("error").isNull(), now).alias("acked_at")), deliveries_path, epoch)

    # replay unfinished work first: delivered but never acknowledged
    unfinished = state().where(F.col("acked_at").isNull()).select("entry_id")
    if not unfinished.isEmpty():
        logged = spark.read.schema(SCHEMAS["stream_entries"]).parquet(entries_dir).where(
            (F.col("tenant") == tenant) & (F.col("stream") == stream)
        ).dropDuplicates(ENTRY_KEY).join(unfinished, "entry_id", "left_semi")
        each(logged, -2 - int(dt.datetime.now().timestamp()))

    return _start(entry_stream(spark, entries_dir, files_per_trigger), each, checkpoint, available_now)


def consumed(spark: SparkSession, out: str) -> DataFrame:
    """Every processed entry once, with whether it was processed (again) and its acknowledgement."""
    rows = read_or_empty(spark, f"{out}/processed", PROCESSED_SCHEMA + ", batch_id bigint")
    acks = read_or_empty(spark, f"{out}/deliveries", DELIVERY_SCHEMA + ", batch_id bigint").groupBy("entry_id").agg(
        (F.max("acked_at").isNotNull()).alias("acknowledged")
    )
    per_entry = rows.groupBy("entry_id").agg(
        F.first("data").alias("data"), F.max("processed_again").alias("processed_again")
    )
    return per_entry.join(acks, "entry_id", "left").select(
        "entry_id", "data", "processed_again", F.coalesce("acknowledged", F.lit(False)).alias("acknowledged")
    )


def handled(spark: SparkSession, out: str) -> DataFrame:
    """Every entry handed to the handler, whether it is acknowledged, and otherwise its latest error."""
    rows = read_or_empty(spark, f"{out}/processed", PROCESSED_SCHEMA + ", batch_id bigint").where("processed_again")
    latest = rows.groupBy("entry_id").agg(F.max(F.struct("handled_at", "error"))["error"].alias("error"))
    error = F.when(~F.col("acknowledged"), F.col("error")).alias("error")
    return consumed(spark, out).join(latest, "entry_id").select("entry_id", "data", "acknowledged", error)


# warehouse sync --------------------------------------------------------------
def start_sync(
    spark: SparkSession,
    entries_dir: str,
    target_path: str,
    runs: sync_ops.RunLog,
    checkpoint_id: str | None,
    checkpoint: str,
    config: str = "Collector Event",
    tenant: str = "collector-a.example",
    stream: str = "events:main",
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Recurring log-to-warehouse load driven by arriving log entries.

    Each micro-batch takes the stream's entries after the configured
    checkpoint, drops keys already in the target (from earlier micro-batches, or
    loaded before) and writes the rest, then records a run with its counts.

    Rows and record are written under the query's id and the micro-batch's
    number.  A micro-batch that is run again after a failure replaces both, so each
    key stays once in the target and each micro-batch keeps one record.
    """
    target = sync_ops.Warehouse(spark, target_path, ("tenant", "stream", "name"))

    def each(batch: DataFrame, epoch: int) -> None:
        entries = batch.where((F.col("tenant") == tenant) & (F.col("stream") == stream)).dropDuplicates(ENTRY_KEY)
        entries = entries.withColumn("id_ms", id_ms("entry_id")).withColumn("id_seq", id_seq("entry_id"))
        events = event_view(entries, keep=("tenant", "stream", "id_ms", "id_seq"))
        sync_ops.load_increment(target, lambda: events, sync_ops.log_order(), runs, config, checkpoint_id,
                                load=f"{query_id(spark)}-{epoch}")

    return _start(entry_stream(spark, entries_dir, files_per_trigger), each, checkpoint, available_now)


__all__ = ["check_required", "consumed", "handled", "hourly_stats", "run_available", "start_consume", "start_stream_stats", "start_sync"]
