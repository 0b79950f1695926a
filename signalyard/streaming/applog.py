"""Keep the log-entry table current as log files are written, rotated and replaced.

log_files arrives as a stream of file versions (path, modified_at, length,
content).  Each micro-batch parses the newest version of each path it holds
into entries and records that version; the current table is every path's
entries from its latest recorded version, so entries of a replaced version
never show and a file re-sent with the same version is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.applog import LOGGER_NAME, log_entries
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming.common import read_or_empty, write_epoch

ENTRY_SCHEMA = "path string, version timestamp, entry_no bigint, timestamp string, level string, message string"
VERSION_SCHEMA = "path string, version timestamp"


def start_applog(
    spark: SparkSession, files_dir: str, out: str, checkpoint: str, logger_name: str = LOGGER_NAME,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    reader = spark.readStream.schema(SCHEMAS["log_files"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    versions = reader.parquet(files_dir)

    def each(batch: DataFrame, epoch: int) -> None:
        newest = batch.groupBy("path").agg(F.max(F.struct("modified_at", "length", "content")).alias("v")).select(
            "path", F.col("v.modified_at").alias("modified_at"), F.col("v.length").alias("length"),
            F.col("v.content").alias("content"),
        )
        entries = log_entries(newest, logger_name=logger_name).select(
            "path", F.col("modified_at").alias("version"), "entry_no", "timestamp", "level", "message"
        )
        write_epoch(entries, f"{out}/entries", epoch)
        write_epoch(newest.select("path", F.col("modified_at").alias("version")), f"{out}/versions", epoch)

    writer = versions.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_entries(spark: SparkSession, out: str) -> DataFrame:
    """Entries of each path's latest version, each once."""
    versions = read_or_empty(spark, f"{out}/versions", VERSION_SCHEMA + ", batch_id bigint")
    latest = versions.groupBy("path").agg(F.max("version").alias("version"))
    entries = read_or_empty(spark, f"{out}/entries", ENTRY_SCHEMA + ", batch_id bigint")
    chosen = entries.join(latest, ["path", "version"], "left_semi")
    return chosen.dropDuplicates(["path", "entry_no"]).select("path", "entry_no", "timestamp", "level", "message")
