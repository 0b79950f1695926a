"""Shared mechanics of the streaming jobs.

Every job writes through `foreachBatch`.  Each micro-batch's output goes to a
`batch_id=<epoch>` partition with dynamic partition overwrite, so when Spark
replays an epoch after a failure the replay replaces its own earlier write
instead of adding to it; progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.session import table_exists


def write_epoch(df: DataFrame, path: str, epoch: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as partition batch_id=epoch (a replay overwrites it)."""
    from pyspark.sql import functions as F

    (
        df.withColumn("batch_id", F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def read_epoch(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    """What one micro-batch wrote; the other ones' files aren't even listed."""
    return read_or_empty(spark, f"{path}/batch_id={epoch}", schema)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by earlier micro-batches, or an empty frame before the first one."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def query_id(spark: SparkSession) -> str:
    """Inside a micro-batch: the id of its query, which stays with the checkpoint folder over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
