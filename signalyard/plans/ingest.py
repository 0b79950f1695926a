"""Ingest jobs: validation, normalisation, quota, reject reports and the append to the log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import as_text
from signalyard.operators import ingest as ops
from signalyard.operators.eventlog import EventLog, stream_of
from signalyard.plans.common import COLLECTOR_TENANT, table
from signalyard.session import new_work_folder

INGEST_STREAM = "events:ingest"
SINGLE_COLUMNS = [
    "request_id", "client", "received_at", "accepted", "error",
    "event_name", "captured_at", "site", "app", "user", "properties",
]
BULK_COLUMNS = [
    "request_id", "pos", "client", "received_at", "accepted", "error",
    "event_name", "captured_at", "site", "app", "user", "properties",
]


def landed_batch(*requests: DataFrame) -> int:
    """A batch id made from the landed request ids: the same requests, in any order or repeated, are the same batch."""
    ids = [r.select(F.lit(i).alias("kind"), "request_id").distinct() for i, r in enumerate(requests)]
    total = F.coalesce(F.sum(F.xxhash64("kind", "request_id").cast("decimal(38,0)")), F.lit(0))
    text = F.concat_ws(":", total.cast("string"), F.count(F.lit(1)))
    return reduce(DataFrame.unionByName, ids).agg(F.pmod(F.xxhash64(text), F.lit(1 << 62)).alias("id")).first()["id"]


def write_outcomes(spark: SparkSession, rows: DataFrame, folder: str, batch_id: int = 0) -> DataFrame:
    """Write accepted and rejected rows in one pass, as two partitions, and read them back.

    outcome=accepted is the accepted-events table and outcome=rejected the
    rejects table; a single write avoids computing the ingest plan twice.
    """
    labelled = rows.withColumn("outcome", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    write_batch(labelled, folder, batch_id, "outcome")
    schema = labelled.withColumn("batch_id", F.lit(batch_id).cast("bigint")).schema
    written = spark.read.schema(schema).parquet(folder).where(F.col("batch_id") == F.lit(batch_id))
    return written.drop("outcome", "batch_id")


def write_batch(rows: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    """Write rows as one batch of a table: a rerun replaces the batch and leaves the others alone."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions).parquet(folder)


def ingest_events(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Landed single-event requests as accepted events and rejected rows with a reason."""
    payloads = table(spark, folder, "event_payloads")
    rows = ops.ingest_single(payloads, zone).select(*SINGLE_COLUMNS)
    return write_outcomes(spark, rows, new_work_folder(spark, "ingest-single")).select(*SINGLE_COLUMNS)


def ingest_bulk(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Landed bulk requests as one accepted or rejected row per list element."""
    bulk = table(spark, folder, "bulk_requests")
    rows = ops.split_bulk(bulk, zone).select(*BULK_COLUMNS)
    return write_outcomes(spark, rows, new_work_folder(spark, "ingest-bulk")).select(*BULK_COLUMNS)


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    """Requests missing event_name or captured_at, with the error text."""
    requests = ops.landed_once(table(spark, folder, "event_payloads"))
    missing = ops.missing_fields()
    return requests.select("request_id", missing.alias("missing")).where(F.size("missing") > 0).select(
        "request_id", "missing", ops.missing_error(F.col("missing")).alias("error")
    )


def normalize_captured_at(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Client capture times parsed into instants, with whether the text carried a zone."""
    from signalyard.functions.times import with_client_time

    requests = ops.landed_once(table(spark, folder, "event_payloads")).where(F.col("captured_at").isNotNull())
    parsed = with_client_time(requests.select("request_id", "captured_at"), "captured_at", "parsed", zone)
    return parsed.select(
        "request_id", F.col("captured_at").alias("captured_text"),
        F.col("parsed.ts").alias("captured_at"), F.col("parsed.zoned").alias("zoned"),
    )


def ingested(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return ops.all_ingested(table(spark, folder, "event_payloads"), table(spark, folder, "bulk_requests"), zone)


def accepted(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return ops.accepted_events(table(spark, folder, "event_payloads"), table(spark, folder, "bulk_requests"), zone)


def reject_report(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Per request with failures: the failed events, their errors and the client."""
    return ops.reject_report(ingested(spark, folder, zone))


def reject_reasons_daily(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Rejected rows per arrival day, endpoint and error."""
    rejected = ingested(spark, folder, zone).where(~F.col("accepted"))
    return rejected.groupBy(F.to_date("received_at").alias("day"), "endpoint", "error").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("request_id").alias("requests")
    )


def rate_limit(spark: SparkSession, folder: str, limit: int = ops.DEFAULT_LIMIT) -> DataFrame:
    """Quota ranks of every distinct request, over_quota beyond the limit."""
    return ops.quota_marks(table(spark, folder, "event_payloads"), table(spark, folder, "bulk_requests"), limit)


LOGGED_FIELDS = (("event_name", "string"), ("captured_at", "timestamp"), ("site", "string"), ("app", "string"),
                 ("user", "string"), ("properties", "string"), ("received_at", "timestamp"))


def to_log_rows(stamped: DataFrame) -> DataFrame:
    """Accepted, id-stamped events as log rows: the event fields as an entry map."""
    from pyspark.sql import types as T

    pairs = []
    for name, kind in LOGGED_FIELDS:
        dtype = T.TimestampType() if kind == "timestamp" else T.StringType()
        pairs += [F.lit(name), as_text(F.col(name), dtype)]
    data = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    cols = ["tenant", "stream", "entry_id", "id_ms", "id_seq", data.alias("data"), "request_id"]
    if "pos" in stamped.columns:
        cols.append(F.col("pos").cast("int").alias("pos"))
    return stamped.select(*cols)


def append_accepted(
    spark: SparkSession, events: DataFrame, log: EventLog, tenant: str, stream: str, batch_id: int
) -> DataFrame:
    """Stamp ids after the stream's high-water mark (from earlier batches) and append as `batch_id`."""
    high = log.high_water(tenant, stream, batch_id=batch_id) if log.exists() else None
    stamped = ops.stamp_ids(events, tenant, stream, high)
    log.append(to_log_rows(stamped), batch_id)
    return stamped


def append_events(
    spark: SparkSession,
    folder: str,
    tenant: str = COLLECTOR_TENANT,
    stream: str = INGEST_STREAM,
    log_path: str | None = None,
    batch_id: int | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Accepted single events appended to a stream of the log; returns the entries written."""
    log = EventLog(spark, log_path or new_work_folder(spark, "log"))
    payloads = table(spark, folder, "event_payloads")
    batch_id = landed_batch(payloads) if batch_id is None else batch_id
    accepted_rows = ops.ingest_single(payloads, zone).where("accepted")
    append_accepted(spark, accepted_rows.drop("accepted", "error"), log, tenant, stream, batch_id)
    # read from the log, which spares working out every event again
    written = stream_of(log.stored(), tenant, stream).where(F.col("batch_id") == F.lit(batch_id))
    return written.select(
        "tenant", "stream", "entry_id", "id_ms", "id_seq", "request_id",
        *[F.try_element_at("data", F.lit(name)).cast(kind).alias(name) for name, kind in LOGGED_FIELDS])


def collect_events(
    spark: SparkSession,
    folder: str,
    tenant: str = COLLECTOR_TENANT,
    stream: str = INGEST_STREAM,
    out: str | None = None,
    batch_id: int | None = None,
    limit: int = ops.DEFAULT_LIMIT,
    zone: str = "UTC",
) -> DataFrame:
    """The whole ingest job: quota, validation, id stamping, log append, rejects and reject report.

    Writes below `out`: log/ (the event log), ingested/ (every row with its
    outcome, the rejects being outcome=rejected) and reject_report/.  Reruns
    over the same landed files overwrite the same batch and outcome
    partitions, so nothing is written twice.
    """
    base = out or new_work_folder(spark, "collect")
    payloads = table(spark, folder, "event_payloads")
    bulk = table(spark, folder, "bulk_requests")
    marks = ops.quota_marks(payloads, bulk, limit)
    rows = ops.apply_quota(ops.all_ingested(payloads, bulk, zone), marks)
    batch_id = landed_batch(payloads, bulk) if batch_id is None else batch_id
    outcomes = write_outcomes(spark, rows, f"{base}/ingested", batch_id)
    write_batch(ops.reject_report(outcomes), f"{base}/reject_report", batch_id)
    log = EventLog(spark, f"{base}/log")
    good = outcomes.where("accepted").drop("accepted", "error")
    stamped = append_accepted(spark, good, log, tenant, stream, batch_id)
    # the id order is total (received_at, request_id, pos, endpoint), so this is what was written
    return stamped.select(
        "tenant", "stream", "entry_id", "id_ms", "id_seq", "endpoint", "request_id",
        F.col("pos").cast("int").alias("pos"), "event_name", "captured_at", "site", "app", "user",
        "properties", "received_at",
    )
