"""Monitoring of the event log: volume, rate, size, consumer backlog and summaries.

All figures are per stream (tenant, stream) and computed from distinct
entries.  Aggregates use partial (map-side) aggregation, so a stream holding
most of the log does not funnel its rows through one task; the only
per-stream lists (consumers, newest ten) are cut to a bounded size before
they are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.ids import entry_id, id_after, id_ms, id_seq
from signalyard.functions.sizes import entry_bytes, size_label
from signalyard.functions.times import with_client_time
from signalyard.operators.ordering import newest_per_stream, with_predecessor

STREAM = ["tenant", "stream"]
STALE_MS = 5_000  # another consumer's pending entry counts as stale after this idle time


def max_id_ms(entries: DataFrame):
    """Greatest id milliseconds in the log (one row to the driver)."""
    return entries.agg(F.max("id_ms")).first()[0]


def stream_length(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*STREAM).agg(F.count(F.lit(1)).alias("length"))


def stream_rate(entries: DataFrame, as_of_ms: int, minutes: int = 1) -> DataFrame:
    """Entries whose id time is at or after as_of - minutes; no upper bound, not divided."""
    since = as_of_ms - minutes * 60_000
    return entries.groupBy(*STREAM).agg(F.count_if(F.col("id_ms") >= F.lit(since)).alias("entries"))


def stream_rate_series(entries: DataFrame) -> DataFrame:
    minute = F.timestamp_millis(F.floor(F.col("id_ms") / F.lit(60_000)).cast("bigint") * F.lit(60_000))
    return entries.groupBy(*STREAM, minute.alias("minute")).agg(F.count(F.lit(1)).alias("entries"))


def stream_size(entries: DataFrame) -> DataFrame:
    sized = entries.groupBy(*STREAM).agg(F.sum(entry_bytes("data")).alias("size_bytes"))
    return sized.select(*STREAM, "size_bytes", size_label("size_bytes").alias("size_label"))


def stream_lag(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per stream and group: pending (delivered, not acked) plus undelivered log entries.

    Counted without pairing every entry with every group: per group, pending
    and delivered counts come from the delivery rows that match a log entry;
    undelivered = stream length - delivered.
    """
    ids = entries.select(*STREAM, "entry_id")
    matched = deliveries.join(ids, [*STREAM, "entry_id"], "left_semi")
    per_group = matched.groupBy(*STREAM, "consumer_group").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("acked_at").isNull()).alias("pending"),
    )
    groups = deliveries.select(*STREAM, "consumer_group").distinct()
    lengths = stream_length(entries)
    out = (
        groups.join(per_group, [*STREAM, "consumer_group"], "left")
        .join(lengths, STREAM, "left")
        .select(
            *STREAM,
            "consumer_group",
            F.coalesce("pending", F.lit(0)).alias("pending"),
            (F.coalesce("length", F.lit(0)) - F.coalesce("delivered", F.lit(0))).alias("undelivered"),
        )
    )
    return out.withColumn("lag", F.col("pending") + F.col("undelivered"))


def _hour(time):
    return F.date_trunc("hour", time)


def consumer_lag_series(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pending and undelivered entries per stream and group at the end of every hour.

    Arrivals, deliveries and acknowledgements become hourly changes first; only
    those small sums are accumulated.  An entry counts from its arrival on,
    whatever its delivery record says.
    """
    group = [*STREAM, "consumer_group"]
    arrival = F.timestamp_millis("id_ms")
    arrived = entries.groupBy(*STREAM, _hour(arrival).alias("hour")).agg(F.count(F.lit(1)).alias("arrived"))
    records = deliveries.groupBy(*group, "entry_id").agg(
        F.max("delivered_at").alias("delivered_at"), F.max("acked_at").alias("acked_at"))
    known = records.join(entries.select(*STREAM, "entry_id", arrival.alias("arrival")), [*STREAM, "entry_id"]).select(
        *group, F.when(F.col("delivered_at").isNotNull(), _hour(F.greatest("delivered_at", "arrival"))).alias("taken"),
        F.when(F.col("acked_at").isNotNull(), _hour(F.greatest("acked_at", "arrival"))).alias("done"))
    waits = F.col("taken").isNotNull() & (F.col("done").isNull() | (F.col("done") > F.col("taken")))
    one, none = F.lit(1), F.lit(0)
    steps = F.array(F.struct(F.when(waits, F.col("taken")).alias("hour"), one.alias("pending"), none.alias("done")),
                    F.struct(F.col("done").alias("hour"), F.when(waits, -one).otherwise(none).alias("pending"), one.alias("done")))
    changes = known.select(*group, F.inline(steps)).where("hour IS NOT NULL").groupBy(*group, "hour").agg(
        F.sum("pending").alias("pending"), F.sum("done").alias("done"))
    latest = arrived.select("hour").unionByName(deliveries.select(_hour(F.greatest("delivered_at", "acked_at")).alias("hour")))
    end = latest.agg(F.max("hour")).first()[0]
    starts = arrived.groupBy(*STREAM).agg(F.min("hour").alias("start"))
    grid = deliveries.select(*group).distinct().join(starts, STREAM).select(
        *group, F.explode(F.sequence("start", F.lit(end).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = Window.partitionBy(*group).orderBy("hour")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("arrived", "pending", "done")}
    filled = grid.join(arrived, [*STREAM, "hour"], "left").join(changes, [*group, "hour"], "left")
    return filled.select(*group, "hour", total["pending"].alias("pending"),
                         (total["arrived"] - total["done"] - total["pending"]).alias("undelivered"),
                         (total["arrived"] - total["done"]).alias("lag"))


def consumer_stats(deliveries: DataFrame, as_of) -> DataFrame:
    """Per consumer: pending rows, idle seconds since its latest activity, and its group's totals."""
    last = F.greatest(F.max("delivered_at"), F.max("acked_at"))
    per = deliveries.groupBy(*STREAM, "consumer_group", "consumer").agg(
        F.count_if(F.col("acked_at").isNull()).alias("pending"),
        last.alias("last_active"),
    )
    idle_ms = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_active")) / F.lit(1000))
    group = Window.partitionBy(*STREAM, "consumer_group")
    return per.select(
        *STREAM,
        "consumer_group",
        "consumer",
        "pending",
        (idle_ms / F.lit(1000.0)).alias("idle_seconds"),
        F.count(F.lit(1)).over(group).alias("group_consumers"),
        F.sum("pending").over(group).alias("group_pending"),
    )


def unacked_entries(
    entries: DataFrame,
    deliveries: DataFrame,
    tenant: str,
    stream: str,
    group: str,
    consumer: str,
    as_of,
    count: int = 100,
) -> DataFrame:
    """What a consumer has left: its own pending (1), others' stale pending (2), undelivered (3)."""
    log = entries.where((F.col("tenant") == tenant) & (F.col("stream") == stream))
    rows = deliveries.where(
        (F.col("tenant") == tenant) & (F.col("stream") == stream) & (F.col("consumer_group") == group)
    ).select("entry_id", "consumer", "delivered_at", "acked_at")
    joined = log.join(rows, "entry_id", "left")
    idle = F.unix_millis(F.lit(as_of).cast("timestamp")) - F.unix_millis("delivered_at")
    cls = (
        F.when(F.col("consumer").isNull(), F.lit(3))
        .when(F.col("acked_at").isNotNull(), F.lit(None))
        .when(F.col("consumer") == consumer, F.lit(1))
        .when(idle >= F.lit(STALE_MS), F.lit(2))
    )
    todo = joined.withColumn("class", cls.cast("int")).where("class IS NOT NULL")
    order = [F.col("class"), F.col("id_ms"), F.col("id_seq")]
    from signalyard.operators.ordering import global_rank

    if count:
        todo = todo.orderBy(*order).limit(count)
    bucket = F.col("class").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("id_ms") / F.lit(60_000)).cast("bigint")
    ranked = global_rank(todo, bucket, order)
    return ranked.select("rank", "class", "entry_id", "data")


def stream_summary(entries: DataFrame, deliveries: DataFrame, as_of_ms: int, group: str = "default") -> DataFrame:
    """One row per stream: length, first/last id, size, rate, lag, consumers and the newest ten."""
    bounds = entries.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("id_ms", "id_seq")).alias("first"),
        F.max(F.struct("id_ms", "id_seq")).alias("last"),
        F.sum(entry_bytes("data")).alias("size_bytes"),
        F.count_if(F.col("id_ms") >= F.lit(as_of_ms - 60_000)).alias("rate"),
    )
    in_group = deliveries.where(F.col("consumer_group") == group)
    lag = stream_lag(entries, in_group).select(*STREAM, "lag")
    consumers = (
        in_group.groupBy(*STREAM, "consumer")
        .agg(F.count_if(F.col("acked_at").isNull()).alias("pending"))
        .groupBy(*STREAM)
        .agg(F.array_sort(F.collect_list(F.struct("consumer", "pending"))).alias("consumers"))
    )
    newest = (
        newest_per_stream(entries, 10)
        .groupBy(*STREAM)
        .agg(F.array_sort(F.collect_list(F.struct("recency", "entry_id", "data")), _by_recency).alias("newest"))
        .select(*STREAM, F.transform("newest", lambda e: F.struct(e["entry_id"].alias("entry_id"), e["data"].alias("data"))).alias("newest"))
    )
    out = bounds.join(lag, STREAM, "left").join(consumers, STREAM, "left").join(newest, STREAM, "left")
    return out.select(
        *STREAM,
        "length",
        entry_id(F.col("first.id_ms"), F.col("first.id_seq")).alias("first_id"),
        entry_id(F.col("last.id_ms"), F.col("last.id_seq")).alias("last_id"),
        "size_bytes",
        size_label("size_bytes").alias("size_label"),
        "rate",
        F.coalesce("lag", "length").alias("lag"),
        F.coalesce("consumers", F.array().cast("array<struct<consumer:string,pending:bigint>>")).alias("consumers"),
        "newest",
    )


def _by_recency(a, b):
    return F.when(a["recency"] < b["recency"], F.lit(-1)).when(a["recency"] > b["recency"], F.lit(1)).otherwise(F.lit(0))


def id_order_violations(entries: DataFrame) -> DataFrame:
    """Entries whose stored received_at is earlier than their id predecessor's, or unreadable."""
    texts = entries.select(*STREAM, "entry_id", "id_ms", "id_seq", F.try_element_at("data", F.lit("received_at")).alias("_text"))
    timed = with_client_time(texts, "_text", "_received").select(
        *STREAM, "entry_id", "id_ms", "id_seq", F.col("_received.ts").alias("received_at")
    )
    linked = with_predecessor(timed, ["received_at"])
    backwards = (
        F.col("received_at").isNotNull()
        & F.col("prev_received_at").isNotNull()
        & (F.col("received_at") < F.col("prev_received_at"))
    )
    unreadable = F.col("received_at").isNull()
    return linked.where(backwards | unreadable).select(
        *STREAM,
        "entry_id",
        F.when(~unreadable, F.col("prev_entry_id")).alias("prev_id"),
        "received_at",
        F.when(~unreadable, F.col("prev_received_at")).alias("prev_received_at"),
    )


def retention_loss(entries: DataFrame, n: int, checkpoints: dict[tuple[str, str], tuple[int, int] | None]) -> DataFrame:
    """Per stream: entries that keeping the n newest would drop, and how many of those a sync has not read.

    `checkpoints` maps a stream to its sync checkpoint (None: nothing read yet);
    streams without a sync get a null dropped_unsynced.
    """
    after = F.lit(None).cast("boolean")
    configured = F.lit(False)
    for (tenant, stream), bound in checkpoints.items():
        cond = (F.col("tenant") == tenant) & (F.col("stream") == stream)
        after = F.when(cond, id_after("id_ms", "id_seq", bound)).otherwise(after)
        configured = configured | cond
    flagged = entries.withColumn("after_checkpoint", after)
    kept = newest_per_stream(entries, n).select(*STREAM, "entry_id").withColumn("kept", F.lit(True))
    marked = flagged.join(kept, [*STREAM, "entry_id"], "left").withColumn("dropped_row", F.col("kept").isNull())
    per = marked.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("length"),
        F.count_if("dropped_row").alias("dropped"),
        F.count_if(F.col("dropped_row") & F.coalesce(F.col("after_checkpoint"), F.lit(False))).alias("unsynced"),
    )
    return per.select(
        *STREAM,
        "length",
        "dropped",
        F.when(configured, F.col("unsynced")).cast("bigint").alias("dropped_unsynced"),
    )


def hourly_volume(entries: DataFrame) -> DataFrame:
    hour = F.timestamp_millis(F.floor(F.col("id_ms") / F.lit(3_600_000)).cast("bigint") * F.lit(3_600_000))
    return entries.groupBy(*STREAM, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(entry_bytes("data")).alias("size_bytes")
    )


def volume_anomalies(entries: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Hours whose entry count departs from the stream's usual volume for that hour of day.

    Each stream's hours, empty ones included from its first hour to the last one of
    the whole log (so a stream that went silent shows), are compared with the median and the median absolute deviation of the
    same hour of day over the whole history (robust to the anomalies
    themselves).  score = 0.6745 * (entries - median) / MAD; |score| above the
    threshold is flagged, 'spike' or 'drop'.
    """
    hourly = hourly_volume(entries).drop("size_bytes")
    span = hourly.groupBy(*STREAM).agg(F.min("hour").alias("lo"), F.max("hour").alias("last"))
    span = span.withColumn("hi", F.max("last").over(Window.partitionBy()))  # one row a stream
    grid = span.select(*STREAM, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = grid.join(hourly, [*STREAM, "hour"], "left").withColumn("entries", F.coalesce("entries", F.lit(0)))
    full = full.withColumn("hour_of_day", F.hour("hour"))
    profile = full.groupBy(*STREAM, "hour_of_day").agg(F.percentile("entries", 0.5).alias("median"))
    scored = full.join(profile, [*STREAM, "hour_of_day"])
    mad = scored.withColumn("abs_dev", F.abs(F.col("entries") - F.col("median"))).groupBy(
        *STREAM, "hour_of_day"
    ).agg(F.percentile("abs_dev", 0.5).alias("mad"))
    scored = scored.join(mad, [*STREAM, "hour_of_day"])
    spread = F.greatest(F.col("mad"), F.lit(1.0))
    score = F.lit(0.6745) * (F.col("entries") - F.col("median")) / spread
    out = scored.withColumn("score", score).where(F.abs("score") > F.lit(threshold))
    return out.select(
        *STREAM,
        "hour",
        F.col("entries").cast("bigint").alias("entries"),
        F.col("median").alias("expected"),
        "score",
        F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
    )


__all__ = [
    "consumer_lag_series",
    "consumer_stats",
    "hourly_volume",
    "id_ms",
    "id_order_violations",
    "id_seq",
    "max_id_ms",
    "retention_loss",
    "stream_lag",
    "stream_length",
    "stream_rate",
    "stream_rate_series",
    "stream_size",
    "stream_summary",
    "unacked_entries",
    "volume_anomalies",
]
