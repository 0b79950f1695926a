"""Continuous ingest of landed single and bulk requests into the event log.

Both landing folders are read as file streams with fixed schemas and unioned
into one request shape.  A request may land twice: Spark's state store keeps the
numbers of the requests seen, by key, so a repeat is dropped in whatever
micro-batch and after whatever restart it comes.  Each micro-batch validates and
normalises the rest, appends accepted events to the log and writes every row,
with its entry id or error, to the outcomes table (rejected rows form the rejects).
No micro-batch reads what earlier ones wrote, so its work follows its own size.

Ids are arrival-based: id_ms is the arrival millisecond, and id_seq is made of the
microsecond within it, the micro-batch's number and a sequence among the
micro-batch's rows of that microsecond.  So ids are unique and increase with
received_at even when requests land late.  They rest on the checkpoint folder:
a stream that is begun anew there needs a new `stream` name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.ids import entry_id
from signalyard.operators import ingest as ops
from signalyard.operators.eventlog import EventLog
from signalyard.plans.ingest import to_log_rows
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming.common import read_epoch, run_available, write_epoch

EPOCH_BITS, SEQUENCE_BITS = 26, 27  # beside 10 bits for the microsecond: 67 million micro-batches, 134 million rows each

OUTCOME_SCHEMA = (
    "endpoint string, request_id bigint, pos int, accepted boolean, error string, event_name string, "
    "captured_at timestamp, site string, app string, user string, properties string, received_at timestamp, "
    "entry_id string, id_ms bigint, id_seq bigint"
)


def landed_stream(spark: SparkSession, single_dir: str, bulk_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    def reader():
        r = spark.readStream
        if files_per_trigger:
            r = r.option("maxFilesPerTrigger", files_per_trigger)
        return r

    single = reader().schema(SCHEMAS["event_payloads"]).parquet(single_dir).select(
        F.lit("single").alias("endpoint"), "request_id", "client", "received_at",
        *ops.EVENT_COLUMNS, F.lit(None).cast("string").alias("events"),
    )
    bulk = reader().schema(SCHEMAS["bulk_requests"]).parquet(bulk_dir).select(
        F.lit("bulk").alias("endpoint"), "request_id", "client", "received_at",
        *[F.lit(None).cast("string").alias(c) for c in ops.EVENT_COLUMNS], "events",
    )
    return single.unionByName(bulk)


def stamp_streaming_ids(rows: DataFrame, epoch: int) -> DataFrame:
    """Entry ids for the accepted rows of one micro-batch (see module notes); rejected rows get none."""
    micros = F.unix_micros("received_at")
    same_time = Window.partitionBy("accepted", "received_at").orderBy("request_id", "pos", "endpoint")
    slot = (F.pmod(micros, F.lit(1000)) * (1 << EPOCH_BITS) + epoch) * (1 << SEQUENCE_BITS)
    return (
        rows.withColumn("id_ms", F.when(F.col("accepted"), F.floor(micros / F.lit(1000)).cast("bigint")))
        .withColumn("id_seq", F.when(F.col("accepted"), slot + F.row_number().over(same_time) - 1))
        .withColumn("entry_id", F.when(F.col("accepted"), entry_id("id_ms", "id_seq")))
    )


def process_batch(
    spark: SparkSession, fresh: DataFrame, epoch: int, outcomes_path: str, log: EventLog,
    tenant: str, stream: str, zone: str,
) -> None:
    """Validate, store and log the requests of one micro-batch, each new and there once."""
    single = ops.ingest_single(fresh.where(F.col("endpoint") == "single").drop("endpoint", "events"), zone)
    single = single.withColumn("endpoint", F.lit("single")).withColumn("pos", F.lit(0))
    bulk = ops.split_bulk(fresh.where(F.col("endpoint") == "bulk").select("request_id", "client", "received_at", "events"), zone)
    bulk = bulk.withColumn("endpoint", F.lit("bulk"))
    cols = ["endpoint", "request_id", "pos", "accepted", "error", *ops.EVENT_COLUMNS, "received_at"]
    rows = stamp_streaming_ids(single.select(*cols).unionByName(bulk.select(*cols)), epoch)
    write_epoch(rows.select(*cols, "entry_id", "id_ms", "id_seq"), outcomes_path, epoch)
    entries = read_epoch(spark, outcomes_path, epoch, OUTCOME_SCHEMA).where("accepted")
    log.append(to_log_rows(entries.withColumn("tenant", F.lit(tenant)).withColumn("stream", F.lit(stream))), epoch)


def start_ingest(
    spark: SparkSession,
    single_dir: str,
    bulk_dir: str,
    outcomes_path: str,
    log_path: str,
    checkpoint: str,
    tenant: str = "collector-a.example",
    stream: str = "events:ingest",
    zone: str = "UTC",
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from `checkpoint`) the continuous ingest; returns the StreamingQuery."""
    log = EventLog(spark, log_path)
    source = landed_stream(spark, single_dir, bulk_dir, files_per_trigger).dropDuplicates(["endpoint", "request_id"])

    def each(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, batch, epoch, outcomes_path, log, tenant, stream, zone)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Every ingested row with its entry id (accepted) or error (rejected)."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)


def run_ingest_until_caught_up(spark: SparkSession, **kwargs) -> None:
    run_available(start_ingest(spark, **kwargs))
