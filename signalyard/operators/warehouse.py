"""Warehouse tables laid out for repeated loads.

A table is stored in buckets of its key, so finding which rows of a batch it
lacks moves the batch to the table's buckets and never the table.  Each load is
a partition of its own, named by the caller: a load that is run again replaces
its rows instead of adding to them.

The table is external: its files lie below `path`, and `path/_layout` says how
they were cut, so any session can open it.  Assume one writer per table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.session import table_exists

BUCKETS = 16  # set by the size the table will reach: about 1 GB a bucket


def new_load() -> str:
    """A name for a load that will not be run again."""
    return uuid.uuid4().hex


def new_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key matches no target row; batch duplicates and null keys are kept.

    Target rows that share a key with the batch are found first, so only those
    keys meet the batch; Spark picks each join's strategy by the sizes it finds.
    """
    hits = target.select(*keys).join(batch.select(*keys), keys, "left_semi").distinct()
    return batch.join(hits, keys, "left_anti")


class Warehouse:
    """The table at `path`, known by `keys`; the last key should tell most rows apart, as it sets the bucket."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] = ("name",)):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.buckets = 0  # until opened
        self.table = f"warehouse_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        # a join on all keys may then use buckets of the last one
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    def exists(self) -> bool:
        return table_exists(self.spark, f"{self.path}/_layout")

    def create(self, like: DataFrame, buckets: int = BUCKETS) -> Warehouse:
        """Create the table with the columns and types of a frame if it is absent; its schema never changes afterwards."""
        if self.buckets:
            return self
        if not self.exists():
            if table_exists(self.spark, self.path):
                raise ValueError(f"{self.path} holds a table that was not laid out in buckets and loads")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
            layout = self.spark.createDataFrame([(columns, self.keys[-1], buckets)], "columns string, bucket_key string, buckets int")
            layout.coalesce(1).write.parquet(f"{self.path}/_layout")
        return self.open()

    def open(self) -> Warehouse:
        """Declare the table to this session, with the loads found in its folder."""
        layout = self.spark.read.parquet(f"{self.path}/_layout").first()
        location = self.path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({layout.columns}, load string) USING parquet "
            # a write then replaces its own load only, whatever the session's overwrite mode
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load) "
            f"CLUSTERED BY (`{layout.bucket_key}`) INTO {layout.buckets} BUCKETS LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
        self.buckets, self.bucket_key = layout.buckets, layout.bucket_key
        return self

    def rows(self, but: str | None = None) -> DataFrame:
        """All rows, or all but those of one load."""
        found = self.with_loads()
        return (found if but is None else found.where(F.col("load") != but)).drop("load")

    def with_loads(self) -> DataFrame:
        """All rows with the name of the load that wrote each."""
        return self.spark.table(self.table)

    def loaded(self, load: str) -> DataFrame:
        """The rows of one load; no other is read."""
        return self.with_loads().where(F.col("load") == load).drop("load")

    def write(self, rows: DataFrame, load: str) -> int:
        """Write a load, replacing what it wrote before; returns its row count.

        Rows are projected to the table's columns by name: further ones are
        dropped, a missing one is an error.
        """
        schema = self.rows().schema
        missing = [c for c in schema.names if c not in rows.columns]
        if missing:
            raise ValueError(f"rows lack target columns: {missing}")
        typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema]).repartition(
            self.buckets, F.col(f"`{self.bucket_key}`"))
        typed.withColumn("load", F.lit(load)).write.insertInto(self.table, overwrite=True)
        return self.loaded(load).count()

    def add_new(self, batch: DataFrame, load: str) -> int:
        """Write the rows of a batch whose key the table lacks; a load that is run again finds the same ones."""
        return self.write(new_rows(batch, self.rows(but=load), list(self.keys)), load)
