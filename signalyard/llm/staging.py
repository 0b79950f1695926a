"""Helpers shared by the corpus operators: staged tables and clash-free working columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.session import new_work_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a frame below the session's shared folder and read it back.

    What follows starts from files that every executor reaches, so a lost
    executor costs a re-read and not the work before it.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str) -> DataFrame:
    """The rows as struct `row`, stored with a unique `number` each that follows the integer key; null keys come last.

    Rows that share a key, or have none, stay apart by their numbers.
    """
    last = F.lit((1 << 63) - 1)
    placed = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                       F.coalesce(df[f"`{key}`"].cast("bigint"), last).alias("key"),
                       F.monotonically_increasing_id().alias("at"))
    ordered = placed.repartitionByRange("key", "at").sortWithinPartitions("key", "at")
    return staged(ordered.select(F.monotonically_increasing_id().alias("number"), "row"), "numbered")


def in_buckets(df: DataFrame) -> DataFrame:
    """The rows as struct `row`, stored in buckets of a unique number `id`: joins on it leave the rows where they are.

    There are as many buckets as the session has shuffle partitions, so one
    setting fits both to the size of the data.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     F.monotonically_increasing_id().alias("id"))
    table = f"rows_{uuid.uuid4().hex}"
    rows.repartition(buckets, "id").write.format("parquet").bucketBy(buckets, "id").option(
        "path", new_work_folder(spark, "rows")).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files stay, and the frame knows them
    return stored


def packed(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """The whole row as one struct `row`, beside copies of (source, new name) columns.

    Working columns can then have any name: none clashes with the caller's.
    `row.*` gives the caller's columns back.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     *[df[f"`{source}`"].alias(name) for source, name in columns])


def chosen(df: DataFrame, condition: Column) -> DataFrame:
    """The caller's rows (struct `row`) for which a computed condition holds.

    A plain filter would be moved below the columns it is computed from, and
    so repeat their work for every element of an array; a generator stays put.
    """
    return df.select(F.inline(F.when(condition, F.array("row"))))


def placed(df: DataFrame, *order: Column) -> DataFrame:
    """The rows, stored in order, with `place`: their number in that order, from 0.

    Rows are cut into ranges of the order, so no task holds more than its
    share; only the number of rows of each range is gathered.  The order is made
    from the rows twice, so pass a stored table, and columns that tell rows apart.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = staged(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)  # the id is a partition's number, then the row's within it
    sizes = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(offsets), part == F.col("part")).select(
        *df.columns, (F.col("offset") + within).alias("place"))
