"""Repair of the warehouse's event table: drop replayed copies, backfill what a sync missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.ids import id_ms, id_seq
from signalyard.operators.warehouse import new_rows

STREAM = ["tenant", "stream"]
KEYS = [*STREAM, "name"]


def repaired(warehouse: DataFrame, events: DataFrame) -> DataFrame:
    """The table with one row per key, and the log's events that it lacks up to the greatest id it holds per stream.

    `events` is the event view of the log with id_ms and id_seq.  Later events
    are left to the next sync, and streams that the table does not hold stay out.
    """
    top = warehouse.groupBy(*STREAM).agg(F.max(F.struct(id_ms("name").alias("ms"), id_seq("name").alias("seq"))).alias("top"))
    covered = events.join(top, STREAM).where(F.struct(F.col("id_ms").alias("ms"), F.col("id_seq").alias("seq")) <= F.col("top"))
    missing = new_rows(covered.select(*warehouse.columns), warehouse, KEYS)
    return warehouse.dropDuplicates(KEYS).unionByName(missing)


def repair_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Copies dropped and entries added per tenant and stream."""
    old = before.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).groupBy(*STREAM).agg(
        F.sum(F.col("rows") - 1).alias("copies_dropped"), F.count(F.lit(1)).alias("kept"))
    new = after.groupBy(*STREAM).agg(F.count(F.lit(1)).alias("now"))
    return old.join(new, STREAM).select(*STREAM, "copies_dropped", (F.col("now") - F.col("kept")).alias("entries_added"))
