"""Reports over the sync run history (one row per batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.ids import id_ms, id_seq
from signalyard.operators.ordering import carried

HOUR_MICROS = 3_600_000_000
BEGINNING = -(1 << 62)


def _last_checkpoint():
    return F.max(F.when(F.col("checkpoint").isNotNull(), F.struct("batch_id", "checkpoint")))["checkpoint"]


def run_report(runs: DataFrame) -> DataFrame:
    grouped = runs.groupBy("run_id").agg(
        F.first("config").alias("config"),
        F.first("status").alias("status"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_count").alias("read"),
        F.sum("inserted").alias("inserted"),
        F.sum("skipped").alias("skipped"),
        _last_checkpoint().alias("checkpoint"),
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended_at").isNull()) == 0, F.max("ended_at")).alias("ended_at"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return grouped.withColumn("duration_seconds", duration)


def failed_runs(runs: DataFrame) -> DataFrame:
    grouped = runs.groupBy("run_id").agg(
        F.first("config").alias("config"),
        F.first("status").alias("status"),
        F.count(F.lit(1)).alias("batches"),
        F.max(F.when(F.col("error").isNotNull(), F.struct("batch_id", "error")))["error"].alias("error"),
        _last_checkpoint().alias("last_checkpoint"),
        F.min("started_at").alias("started_at"),
        F.count_if(F.col("ended_at").isNull()).alias("open_batches"),
    )
    failing = (F.col("status") == "Failed") | ((F.col("status") == "Running") & (F.col("open_batches") > 0))
    return grouped.where(failing).drop("open_batches")


def running_total(runs: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return runs.select(
        "run_id", "batch_id", "inserted",
        F.sum(F.coalesce("inserted", F.lit(0))).over(w).cast("bigint").alias("total_inserted"),
    )


def checkpoint_in_force(runs: DataFrame) -> DataFrame:
    """config, run_id, started_at and the checkpoint that earlier batches of the config had stored by then."""
    starts = runs.groupBy("config", "run_id").agg(F.min("started_at").alias("started_at"))
    position = F.struct("started_at", "run_id", "batch_id", "checkpoint")
    stored = runs.where("checkpoint IS NOT NULL").select("config", "run_id", "started_at", F.lit(1).alias("kind"), position.alias("stored"))
    asked = starts.withColumn("kind", F.lit(0)).withColumn("stored", F.lit(None).cast(stored.schema["stored"].dataType))
    # a run comes before what was stored at the same moment
    marks = carried(asked.unionByName(stored), ["config"], F.to_date("started_at"), ["started_at", "kind"], "stored", "last")
    return marks.where("kind = 0").select("config", "run_id", "started_at", F.col("last.checkpoint").alias("checkpoint"))


def lag_by_config(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """How old the oldest unsynced source row was when each run started.

    `positions` has one row per config and source position: config, micros
    (time) and seq (order within it).  Each run looks up the next position after
    its checkpoint, within hours of positions rather than over a whole source.
    """
    at = F.struct("micros", "seq")
    sources = positions.distinct().select(
        "config", "micros", "seq", F.lit(1).alias("kind"), at.alias("position"), F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("timestamp").alias("started_at"), F.lit(None).cast("string").alias("checkpoint"))
    time = F.unix_micros(F.substring_index("checkpoint", "|", 1).try_cast("timestamp"))
    asked = checkpoint_in_force(runs).select(
        "config", F.coalesce(id_ms("checkpoint") * 1000, time, F.lit(BEGINNING)).alias("micros"),
        F.coalesce(id_seq("checkpoint"), F.lit((1 << 63) - 1)).alias("seq"), F.lit(0).alias("kind"),
        F.lit(None).cast(sources.schema["position"].dataType).alias("position"), "run_id", "started_at", "checkpoint")
    both = sources.unionByName(asked).withColumn("at", at)
    found = carried(both, ["config"], F.floor(F.col("micros") / HOUR_MICROS), ["at", "kind"], "position", "next", backwards=True)
    oldest = F.timestamp_micros("next.micros")
    unsynced = F.when(oldest <= F.col("started_at"), oldest)
    age = (F.unix_micros("started_at") - F.unix_micros("oldest_unsynced")) / F.lit(1_000_000.0)
    return found.where("kind = 0").select(
        F.col("config").alias("config_name"), "run_id", "started_at", "checkpoint", unsynced.alias("oldest_unsynced")
    ).withColumn("age_seconds", age)
