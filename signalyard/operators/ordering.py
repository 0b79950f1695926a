"""Order-dependent helpers that avoid one all-rows (or all-of-a-hot-stream) partition.

A plain `row_number().over(Window.partitionBy(stream).orderBy(id))` sends a
whole stream to one task; the main event stream holds most of the log.  These
helpers cut the order into coarse buckets (a minute of ids, a second of
arrival), aggregate per bucket first, and only rank or compare inside buckets,
so the work spreads over buckets while the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    bucket: Column,
    order_cols: list[Column],
    name: str = "rank",
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """1-based rank in `order_cols` order within `partition_cols` (or over all rows).

    `bucket` must be monotonic with the order (non-decreasing along it).  Per
    bucket counts become running offsets in a small aggregate; each row's rank
    is its bucket offset plus its row number inside the bucket.
    """
    parts = list(partition_cols or [])
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    keyed = keyed.withColumn("_local", F.row_number().over(local))
    joined = keyed.join(offsets, [*parts, "_bucket"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_offset", "_local"
    )


def id_bucket(ms: str = "id_ms") -> Column:
    """Minute of an entry id: the coarse order key for ids."""
    return F.floor(F.col(ms) / F.lit(60_000)).cast("bigint")


def carried(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, name: str,
            backwards: bool = False) -> DataFrame:
    """Add `name`: the last `value` that is not null among the rows before each one, in `order` within `keys`.

    Values must grow along the order.  With `backwards` the first column of the
    order and `bucket` run down, which gives the next value after each row.
    """
    pick, along = (F.min, F.desc) if backwards else (F.max, F.asc)
    before = (Window.unboundedPreceding, -1)
    keyed = df.withColumn("_bucket", bucket)
    near = Window.partitionBy(*keys, "_bucket").orderBy(along(order[0]), *order[1:]).rowsBetween(*before)
    far = Window.partitionBy(*keys).orderBy(along("_bucket")).rowsBetween(*before)
    buckets = keyed.groupBy(*keys, "_bucket").agg(pick(value).alias("_best"))
    buckets = buckets.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_at"),
                             pick("_best").over(far).alias("_far"))
    same = F.col("_bucket").eqNullSafe(F.col("_at"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    found = keyed.withColumn("_near", pick(value).over(near)).join(buckets, same)
    return found.select(*df.columns, F.coalesce("_near", "_far").alias(name))


def newest_per_stream(entries: DataFrame, n: int, keys: tuple[str, ...] = ("tenant", "stream")) -> DataFrame:
    """The n greatest-id entries of each stream, with `recency` 1 for the newest.

    Per-minute counts locate the minute holding each stream's n-th newest
    entry; minutes after it are kept whole and only that one minute is ranked.
    """
    parts = list(keys)
    keyed = entries.withColumn("_minute", id_bucket())
    counts = keyed.groupBy(*parts, "_minute").agg(F.count(F.lit(1)).alias("_rows"))
    newer = Window.partitionBy(*parts).orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_newer", F.coalesce(F.sum("_rows").over(newer), F.lit(0)))
    wanted = counts.where(F.col("_newer") < F.lit(n)).select(*parts, "_minute", "_newer")
    kept = keyed.join(wanted, [*parts, "_minute"])
    local = Window.partitionBy(*parts, "_minute").orderBy(F.desc("id_ms"), F.desc("id_seq"))
    kept = kept.withColumn("recency", (F.col("_newer") + F.row_number().over(local)).cast("bigint"))
    return kept.where(F.col("recency") <= F.lit(n)).drop("_minute", "_newer")


def with_predecessor(entries: DataFrame, value_cols: list[str], keys: tuple[str, ...] = ("tenant", "stream")) -> DataFrame:
    """Add prev_<col> for each value column: the values of the previous entry in id order.

    Inside a minute of ids the predecessor comes from `lag`; the first entry of
    a minute takes the last entry of the closest earlier minute, found from a
    per-minute aggregate.
    """
    parts = list(keys)
    keyed = entries.withColumn("_minute", id_bucket())
    w = Window.partitionBy(*parts, "_minute").orderBy("id_ms", "id_seq")
    for c in ["entry_id", *value_cols]:
        keyed = keyed.withColumn(f"_lag_{c}", F.lag(c).over(w))
    keyed = keyed.withColumn("_first", F.row_number().over(w) == 1)
    last = keyed.groupBy(*parts, "_minute").agg(
        F.max(F.struct("id_ms", "id_seq", *[F.col(c) for c in ["entry_id", *value_cols]])).alias("_last")
    )
    earlier = Window.partitionBy(*parts).orderBy("_minute")
    carry = last.select(*parts, "_minute", F.lag("_last").over(earlier).alias("_carry"))
    joined = keyed.join(carry, [*parts, "_minute"])
    out = joined
    for c in ["entry_id", *value_cols]:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    drop = ["_minute", "_first", "_carry", *[f"_lag_{c}" for c in ["entry_id", *value_cols]]]
    return out.drop(*drop)
