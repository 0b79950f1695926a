"""The request quota over arriving requests, with per-window state across micro-batches.

Every micro-batch stores its requests by the day of their window, then ranks
again all stored requests of the windows it touches, so a late request takes
the rank its arrival time gives it however late it lands.  Windows that get no
more requests are never read again: their days are pruned from the scan.

Marks are written per micro-batch; the current mark of a request is the one
from its latest micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.operators.ingest import DEFAULT_LIMIT, WINDOW_SECONDS
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming.common import read_or_empty, run_available, write_epoch

MARK_SCHEMA = (
    "endpoint string, request_id bigint, client string, window_start timestamp, "
    "rank bigint, over_quota boolean"
)
REQUEST_SCHEMA = (
    "endpoint string, request_id bigint, client string, received_at timestamp, "
    "window_start timestamp, batch_id bigint, day date"
)
WINDOW_KEY = ["endpoint", "client", "window_start"]


def request_stream(spark: SparkSession, single_dir: str, bulk_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    def reader():
        r = spark.readStream
        if files_per_trigger:
            r = r.option("maxFilesPerTrigger", files_per_trigger)
        return r

    single = reader().schema(SCHEMAS["event_payloads"]).parquet(single_dir).select(
        F.lit("single").alias("endpoint"), "request_id", "client", "received_at",
        F.lit(WINDOW_SECONDS["single"]).alias("window_seconds"),
    )
    bulk = reader().schema(SCHEMAS["bulk_requests"]).parquet(bulk_dir).select(
        F.lit("bulk").alias("endpoint"), "request_id", "client", "received_at",
        F.lit(WINDOW_SECONDS["bulk"]).alias("window_seconds"),
    )
    requests = single.unionByName(bulk)
    width = F.col("window_seconds").cast("bigint") * F.lit(1_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("received_at") / width).cast("bigint") * width)
    return requests.withColumn("window_start", start)


def start_quota(
    spark: SparkSession,
    single_dir: str,
    bulk_dir: str,
    marks_path: str,
    requests_path: str,
    checkpoint: str,
    limit: int = DEFAULT_LIMIT,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the streaming quota; requests and marks are stored per micro-batch."""

    def each(batch: DataFrame, epoch: int) -> None:
        requests = batch.select(*WINDOW_KEY, "request_id", "received_at").distinct()
        write_epoch(requests.withColumn("day", F.to_date("window_start")), requests_path, epoch, ("day",))
        stored = read_or_empty(spark, requests_path, REQUEST_SCHEMA).where(F.col("batch_id") <= epoch)
        current = stored.where(F.col("batch_id") == epoch)
        days = [row["day"] for row in current.select("day").distinct().collect()]  # partition values
        touched = current.select(*[F.col(c).alias(f"touched_{c}") for c in WINDOW_KEY]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in WINDOW_KEY]
        rows = stored.where(F.col("day").isin(days)).join(touched, same, "left_semi").select(
            *WINDOW_KEY, "request_id", "received_at").distinct()
        rank = F.row_number().over(Window.partitionBy(*WINDOW_KEY).orderBy("received_at", "request_id"))
        marks = rows.withColumn("rank", rank.cast("bigint")).withColumn("over_quota", F.col("rank") > limit)
        write_epoch(marks.drop("received_at"), marks_path, epoch)

    writer = request_stream(spark, single_dir, bulk_dir, files_per_trigger).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_marks(spark: SparkSession, marks_path: str) -> DataFrame:
    """The latest mark of every request."""
    rows = read_or_empty(spark, marks_path, MARK_SCHEMA + ", batch_id bigint")
    latest = rows.groupBy("endpoint", "request_id").agg(F.max_by(F.struct(*[c.split()[0] for c in MARK_SCHEMA.split(", ")]), "batch_id").alias("m"))
    return latest.select("m.*")


def run_quota_until_caught_up(spark: SparkSession, **kwargs) -> None:
    run_available(start_quota(spark, **kwargs))
