"""The ordered event log.

The log is a Parquet table partitioned by `tenant, stream, batch_id` with one
row per entry: `entry_id` ('<ms>-<seq>'), its numeric parts, the entry's
fields as a `map<string,string>` and, for entries written by ingest, the
request they came from.  Appends write a new `batch_id` partition with dynamic
overwrite, so replaying a batch replaces itself, and store the batch's figures (entries,
bytes, least and greatest id).

Entries are removed by marks that readers apply: deleted ids, and for each stream a
floor below which nothing is kept.  So neither a delete nor a trim rewrites a
stream.  A trim finds its floors from the figures and the newest batches, for all
streams in one job, and empties the batches that lie below them whole.
`merge_removed` rewrites the streams that still hold marked rows, when it suits.

Readers de-duplicate entries (a replayed landing leaves identical copies) and
order by the numeric id pair.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.functions.ids import entry_id, id_after, id_at_or_after, id_at_or_before, id_ms, id_seq, parse_id
from signalyard.functions.sizes import entry_bytes
from signalyard.functions.text import as_text
from signalyard.functions.times import with_client_time
from signalyard.operators.ordering import global_rank, id_bucket, newest_per_stream
from signalyard.session import new_work_folder, table_exists

STREAM_KEY = ["tenant", "stream"]
ENTRY_KEY = [*STREAM_KEY, "entry_id"]
EVENT_TEXT_FIELDS = ["event_name", "site", "app", "user", "properties"]
EVENT_VIEW = [
    "name", "event_name", "captured_at", "properties", "site", "user", "app",
    "received_at", "creation", "modified",
]
DEFAULT_MAX_LENGTH = 100_000

LOG_COLUMNS = [
    ("entry_id", "string"), ("id_ms", "bigint"), ("id_seq", "bigint"),
    ("data", "map<string,string>"), ("request_id", "bigint"), ("pos", "int"),
]
LOG_PARTITIONS = [("tenant", "string"), ("stream", "string"), ("batch_id", "bigint")]


def distinct_entries(raw: DataFrame) -> DataFrame:
    """One row per (tenant, stream, entry_id) with numeric id parts; copies collapse."""
    return raw.dropDuplicates(ENTRY_KEY).withColumn("id_ms", id_ms("entry_id")).withColumn(
        "id_seq", id_seq("entry_id")
    )


def stream_of(entries: DataFrame, tenant: str, stream: str) -> DataFrame:
    return entries.where((F.col("tenant") == F.lit(tenant)) & (F.col("stream") == F.lit(stream)))


def event_view(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed event columns from entry fields: absent keys give null, unknown keys go.

    name is the entry id; captured_at and received_at are parsed like client
    times (naive values are UTC, unparseable ones null); creation and modified
    copy received_at.
    """
    def field(key: str):
        return F.try_element_at("data", F.lit(key))

    texts = entries.select(
        *keep, "entry_id", "data",
        field("captured_at").alias("_captured_text"), field("received_at").alias("_received_text"),
    )
    timed = with_client_time(with_client_time(texts, "_captured_text", "_captured"), "_received_text", "_received")
    return timed.select(
        *keep,
        F.col("entry_id").alias("name"),
        field("event_name").alias("event_name"),
        F.col("_captured.ts").alias("captured_at"),
        field("properties").alias("properties"),
        field("site").alias("site"),
        field("user").alias("user"),
        field("app").alias("app"),
        F.col("_received.ts").alias("received_at"),
        F.col("_received.ts").alias("creation"),
        F.col("_received.ts").alias("modified"),
    )


def pack_rows(df: DataFrame, id_col: str = "name") -> DataFrame:
    """Any table as log entries: (id, map of the row's non-null fields as text).

    '' is kept; values take the text forms of `as_text`.
    """
    pairs = []
    for f in df.schema.fields:
        if f.name == id_col:
            continue
        pairs += [F.lit(f.name), as_text(F.col(f.name), f.dataType)]
    data = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(F.col(id_col).cast("string").alias("id"), data.alias("data"))


def scan_range(
    entries: DataFrame,
    tenant: str,
    stream: str,
    min_id: tuple[int, int] | None = None,
    max_id: tuple[int, int] | None = None,
    order: str = "desc",
    count: int = 10,
) -> DataFrame:
    """Entries between two ids, both ends inclusive, in id order, the first `count` (0 = all)."""
    rows = stream_of(entries, tenant, stream).where(
        id_at_or_after("id_ms", "id_seq", min_id) & id_at_or_before("id_ms", "id_seq", max_id)
    )
    return ranked(rows, descending=(order == "desc"), limit=count or None)


def ranked(rows: DataFrame, descending: bool, limit: int | None) -> DataFrame:
    """Rank rows by id (1 = first in the order); a limit keeps the first `limit`.

    With a limit, Spark plans a distributed top-k; without one the rank comes
    from per-minute offsets instead of a single-partition window.
    """
    if descending:
        order = [F.desc("id_ms"), F.desc("id_seq")]
        bucket = -id_bucket()
    else:
        order = [F.asc("id_ms"), F.asc("id_seq")]
        bucket = id_bucket()
    if limit is not None:
        top = rows.orderBy(*order).limit(limit)
        return global_rank(top, bucket, order)
    return global_rank(rows, bucket, order)


def scan_since(
    entries: DataFrame,
    tenant: str,
    stream: str,
    checkpoint: tuple[int, int] | None,
    batch_size: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Entries from a checkpoint id onward, oldest first; the checkpoint entry itself when inclusive."""
    bound = id_at_or_after if inclusive else id_after
    rows = stream_of(entries, tenant, stream).where(bound("id_ms", "id_seq", checkpoint))
    return ranked(rows, descending=False, limit=batch_size)


def lookup(entries: DataFrame, tenant: str, stream: str, ids: DataFrame) -> DataFrame:
    """Entries under the given ids (a DataFrame with id_ms, id_seq); unknown ids give no row."""
    wanted = ids.select("id_ms", "id_seq").dropDuplicates()
    return stream_of(entries, tenant, stream).join(wanted, ["id_ms", "id_seq"], "left_semi")


def ids_frame(spark: SparkSession, ids: list[str]) -> DataFrame:
    """Id texts given by a caller as a DataFrame of numeric pairs ('5-010' is 5-10)."""
    rows = spark.createDataFrame([(i,) for i in ids], "entry_id string")
    return rows.select(id_ms("entry_id").alias("id_ms"), id_seq("entry_id").alias("id_seq")).where(
        "id_ms IS NOT NULL"
    )


def list_streams(entries: DataFrame, tenant: str) -> DataFrame:
    return (
        entries.where(F.col("tenant") == F.lit(tenant))
        .groupBy("tenant", "stream")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


MARK_SCHEMA = "tenant string, stream string, id_ms bigint, id_seq bigint"
FIGURE_SCHEMA = (
    "tenant string, stream string, entries bigint, size_bytes bigint, least struct<id_ms:bigint,id_seq:bigint>, "
    "greatest struct<id_ms:bigint,id_seq:bigint>, batch_id bigint"
)


class EventLog:
    """A log table at `path`, partitioned by tenant, stream and batch_id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # reading -----------------------------------------------------------
    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def _side_table(self, name: str, schema: str) -> DataFrame:
        """One of the small tables beside the entries; readers of `path` don't see them."""
        path = f"{self.path}/_{name}"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def stored(self) -> DataFrame:
        """All rows in the log's files, removed ones included."""
        cols = ", ".join(f"{n} {t}" for n, t in LOG_COLUMNS + LOG_PARTITIONS)
        if not self.exists():
            return self.spark.createDataFrame([], cols)
        return self.spark.read.schema(cols).parquet(self.path)

    def floors(self) -> DataFrame:
        """Per trimmed stream, the least id that is kept."""
        marks = self._side_table("floors", MARK_SCHEMA).groupBy(*STREAM_KEY)
        return marks.agg(F.max(F.struct("id_ms", "id_seq")).alias("floor"))

    def raw(self) -> DataFrame:
        """The rows that were not removed."""
        rows = self.stored()
        if table_exists(self.spark, f"{self.path}/_floors"):
            above = F.col("floor").isNull() | (F.struct("id_ms", "id_seq") >= F.col("floor"))
            rows = rows.join(self.floors(), STREAM_KEY, "left").where(above).select(*rows.columns)
        if table_exists(self.spark, f"{self.path}/_deleted"):
            rows = rows.join(self._side_table("deleted", MARK_SCHEMA), [*STREAM_KEY, "id_ms", "id_seq"], "left_anti").select(*rows.columns)
        return rows

    def figures(self) -> DataFrame:
        """Per stream and batch: entries, size_bytes, least and greatest id, as appended."""
        return self._side_table("figures", FIGURE_SCHEMA)

    def entries(self) -> DataFrame:
        """Distinct entries as (tenant, stream, entry_id, data, id_ms, id_seq)."""
        return self.raw().select("tenant", "stream", "entry_id", "data", "id_ms", "id_seq").dropDuplicates(ENTRY_KEY)

    def high_water(self, tenant: str, stream: str, batch_id: int | None = None) -> tuple[int, int] | None:
        """Greatest id of a stream that comes before batch `batch_id`; one row at a time reaches the driver.

        A batch that is in the log already was stamped after what lies below its
        first id, so a replay starts from the same place.  Removed entries count,
        so their ids are never given again.
        """
        rows, place = stream_of(self.stored(), tenant, stream), F.struct("id_ms", "id_seq")
        if batch_id is not None:
            own = F.col("batch_id") == F.lit(batch_id)
            first = rows.where(own).agg(F.min(place).alias("m")).first()["m"]
            rows = rows.where(~own)
            if first is not None:
                same = F.col("id_ms") == first["id_ms"]
                rows = rows.where((F.col("id_ms") < first["id_ms"]) | (same & (F.col("id_seq") < first["id_seq"])))
        top = rows.agg(F.max(place).alias("m")).first()["m"]
        return None if top is None else (top["id_ms"], top["id_seq"])

    # writing -----------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write rows (tenant, stream, entry_id, id_ms, id_seq, data[, request_id, pos]) as batch `batch_id`.

        Dynamic partition overwrite replaces an earlier write of the same batch,
        so a replay never adds an entry twice.  The first append creates the log.
        """
        out = rows
        for name, dtype in LOG_COLUMNS:
            if name not in out.columns:
                out = out.withColumn(name, F.lit(None).cast(dtype))
        out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        ordered = out.select(*[n for n, _ in LOG_COLUMNS], *[n for n, _ in LOG_PARTITIONS])
        (
            # by hour of the id, so that many tasks write a large stream
            ordered.repartition("tenant", "stream", "batch_id", F.floor(F.col("id_ms") / 3_600_000))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*[n for n, _ in LOG_PARTITIONS])
            .parquet(self.path)
        )
        written = self.stored().where(F.col("batch_id") == batch_id)
        place = F.struct("id_ms", "id_seq")
        figures = written.groupBy(*STREAM_KEY, "batch_id").agg(
            F.count(F.lit(1)).alias("entries"), F.sum(entry_bytes("data")).alias("size_bytes"),
            F.min(place).alias("least"), F.max(place).alias("greatest"))
        figures.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id").parquet(f"{self.path}/_figures")

    def import_entries(self, raw: DataFrame, batch_id: int = 0) -> None:
        """Load a (tenant, stream, entry_id, data) dump into the log layout, copies collapsed."""
        self.append(distinct_entries(raw), batch_id)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """The log as a table whose partitions a statement can replace one by one, emptied ones included."""
        spark, table = self.spark, f"signalyard_log_{uuid.uuid4().hex[:12]}"
        cols = ", ".join(f"{n} {t}" for n, t in LOG_COLUMNS + LOG_PARTITIONS)
        location = self.path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (tenant, stream, batch_id) "
            f"LOCATION '{location}' OPTIONS (partitionOverwriteMode 'static')"
        )
        try:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            yield table
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _overwrite_stream(self, tenant: str, stream: str, survivors: DataFrame | None) -> None:
        """Replace one stream's partitions by `survivors` (None drops the stream).

        Survivors are staged first, because a table cannot be overwritten from a
        plan that reads it.  A static overwrite of PARTITION (tenant, stream)
        removes every batch partition of that stream, including the ones left
        empty, and leaves other streams alone.
        """
        spark = self.spark
        source = f"signalyard_keep_{uuid.uuid4().hex[:12]}"
        if survivors is not None:
            staged = new_work_folder(spark, "log-stage")
            survivors.select("entry_id", "id_ms", "id_seq", "data", "request_id", "pos", "batch_id").write.parquet(staged)
            spark.read.parquet(staged).createOrReplaceTempView(source)
            select = f"SELECT entry_id, id_ms, id_seq, data, request_id, pos, batch_id FROM {source}"
        else:
            empty = ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in LOG_COLUMNS) + ", CAST(NULL AS bigint) AS batch_id"
            select = f"SELECT {empty} WHERE false"
        with self._as_table() as table:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (tenant = :tenant, stream = :stream, batch_id) {select}",
                args={"tenant": tenant, "stream": stream},
            )
        spark.catalog.dropTempView(source)

    def _mark(self, name: str, marks: DataFrame) -> None:
        marks.select(*[c.split()[0] for c in MARK_SCHEMA.split(", ")]).write.mode("append").parquet(f"{self.path}/_{name}")

    def delete(self, tenant: str, stream: str, ids: DataFrame) -> None:
        """Remove entries by id (ids: id_ms, id_seq); unknown ids are ignored, and no entry is rewritten."""
        wanted = ids.select("id_ms", "id_seq").dropDuplicates()
        found = stream_of(self.raw(), tenant, stream).select(*STREAM_KEY, "id_ms", "id_seq").join(
            wanted, ["id_ms", "id_seq"], "left_semi").distinct()
        self._mark("deleted", found)

    def drop_stream(self, tenant: str, stream: str) -> None:
        """Remove every entry of one stream; other streams are untouched."""
        self._overwrite_stream(tenant, stream, None)

    def _cut_offs(self, rows: DataFrame, n: int) -> DataFrame:
        """Per stream the id of its n-th newest entry; streams with fewer have none."""
        newest = newest_per_stream(rows.dropDuplicates(ENTRY_KEY), n)
        return newest.where(F.col("recency") == n).select(*STREAM_KEY, F.struct("id_ms", "id_seq").alias("floor"))

    def trim(self, n: int | None = None, protect: dict[tuple[str, str], str] | None = None) -> list[tuple[str, str]]:
        """Exact retention of the n newest entries per stream; returns the streams that lost entries.

        Batches that surely hold a stream's n newest entries are known from the
        figures, so older ones aren't read.  `protect` keeps what follows a checkpoint.
        """
        n = n or DEFAULT_MAX_LENGTH
        rows, figures = self.raw(), self.figures()
        deleted = self._side_table("deleted", MARK_SCHEMA).groupBy(*STREAM_KEY).agg(F.count(F.lit(1)).alias("gone"))
        newer = Window.partitionBy(*STREAM_KEY).orderBy(F.desc("least"))
        enough = F.sum("entries").over(newer) - F.coalesce("gone", F.lit(0)) >= n
        reach = figures.join(deleted, STREAM_KEY, "left").withColumn("enough", enough).where("enough").groupBy(
            *STREAM_KEY).agg(F.max("least").alias("reach"))
        near = figures.join(reach, STREAM_KEY).where("greatest >= reach").select(*STREAM_KEY, "batch_id")
        cuts = self._cut_offs(rows.join(near, [*STREAM_KEY, "batch_id"]), n)
        # entries that lie in two batches count twice in the figures, and leave fewer than n
        short = reach.join(cuts, STREAM_KEY, "left_anti")
        if not short.isEmpty():
            cuts = cuts.unionByName(self._cut_offs(rows.join(short, STREAM_KEY, "left_semi"), n))
        if protect:
            places = [(*stream, *parse_id(checkpoint)) for stream, checkpoint in protect.items()]
            guarded = self.spark.createDataFrame(places, MARK_SCHEMA).select(
                *STREAM_KEY, F.struct("id_ms", (F.col("id_seq") + 1).alias("id_seq")).alias("guard"))
            cuts = cuts.join(guarded, STREAM_KEY, "left").select(*STREAM_KEY, F.least("floor", "guard").alias("floor"))
        # a stream loses entries when something it still holds lies below its new floor
        lowest = rows.groupBy(*STREAM_KEY).agg(F.min(F.struct("id_ms", "id_seq")).alias("lowest"))
        losing = cuts.join(lowest, STREAM_KEY).where("lowest < floor").select(*STREAM_KEY, "floor.*")
        streams = {(r["tenant"], r["stream"]): (r["id_ms"], r["id_seq"]) for r in losing.collect()}  # one row a stream
        if streams:
            self._mark("floors", self.spark.createDataFrame([(*k, *v) for k, v in streams.items()], MARK_SCHEMA))
            self._empty_batches_below_floors()
        return sorted(streams)

    def _empty_batches_below_floors(self) -> None:
        """Empty the batches of which no entry is kept; their rows aren't read."""
        held = self.stored().select(*STREAM_KEY, "batch_id").distinct()
        below = self.figures().join(self.floors(), STREAM_KEY).where("greatest < floor").join(
            held, [*STREAM_KEY, "batch_id"], "left_semi").select(*STREAM_KEY, "batch_id")
        empty = ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in LOG_COLUMNS)
        with self._as_table() as table:
            for batch in below.collect():  # partition names
                self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (tenant = :tenant, stream = :stream, "
                               f"batch_id = {batch['batch_id']}) SELECT {empty} WHERE false",
                               args={"tenant": batch["tenant"], "stream": batch["stream"]})

    def merge_removed(self) -> list[tuple[str, str]]:
        """Rewrite the streams that hold removed entries without them; returns those streams.

        The marks stay, as they are small and keep a replayed batch from bringing entries back.
        """
        stored = self.stored().select(*STREAM_KEY, "id_ms", "id_seq")
        below = stored.join(self.floors(), STREAM_KEY).where(F.struct("id_ms", "id_seq") < F.col("floor"))
        deleted = stored.join(self._side_table("deleted", MARK_SCHEMA), [*STREAM_KEY, "id_ms", "id_seq"], "left_semi")
        holding = below.select(*STREAM_KEY).unionByName(deleted.select(*STREAM_KEY)).distinct().collect()  # stream names
        streams = sorted((r["tenant"], r["stream"]) for r in holding)
        for tenant, stream in streams:
            self._overwrite_stream(tenant, stream, stream_of(self.raw(), tenant, stream).dropDuplicates(ENTRY_KEY))
        return streams
