"""Validation and normalisation of landed telemetry requests.

A single request carries one event; a bulk request carries a JSON list of
events.  Each event needs `event_name` and `captured_at` (null and '' are
missing, white space alone is present), a capture time in a strict ISO form,
and gets `properties` defaulted to '{}'.  Good events are never blocked by bad
ones: every list element becomes its own accepted or rejected row.

Rows that share a request_id are copies of one landed request, so each
request is taken once.  On the accepted path only the de-duplication, the
quota window and the id sequence shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.ids import entry_id
from signalyard.functions.times import with_client_time
from signalyard.sources.tables import EVENT_FIELDS

REQUIRED_FIELDS = ("event_name", "captured_at")
MISSING_PREFIX = "Missing required fields: "
INVALID_TIME = "Invalid captured_at"
NOT_A_LIST = "Events must be a list"
NOT_AN_OBJECT = "Event must be an object"
OVER_QUOTA = "Rate limit exceeded"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# default quota: requests per client and window, window seconds per endpoint
DEFAULT_LIMIT = 10
WINDOW_SECONDS = {"single": 600, "bulk": 3600}

EVENT_COLUMNS = ["event_name", "captured_at", "site", "app", "user", "properties"]


def landed_once(df: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per landed request (copies share the key and are identical)."""
    return df.dropDuplicates([key])


def is_missing(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def missing_fields(prefix: str = "") -> Column:
    """Names of the required fields that are null or '' in the order event_name, captured_at."""
    checks = [F.when(is_missing(f"{prefix}{name}"), F.lit(name)) for name in REQUIRED_FIELDS]
    return F.array_compact(F.array(*checks))


def missing_error(missing: Column) -> Column:
    return F.when(F.size(missing) > 0, F.concat(F.lit(MISSING_PREFIX), F.array_join(missing, ", ")))


def validate_and_normalise(df: DataFrame, zone: str = "UTC", reject: Column | None = None) -> DataFrame:
    """Add accepted/error and replace the six raw fields by their normalised forms.

    `reject` is an optional earlier error (a non-object list element) that wins
    over the field checks.
    """
    df = with_client_time(df, "captured_at", "_captured", zone, filtered=True)
    parsed = F.col("_captured")
    # the list of names is only made for the few rows that lack one
    error = F.when(reduce(Column.__or__, map(is_missing, REQUIRED_FIELDS)), missing_error(missing_fields()))
    error = F.coalesce(error, F.when(parsed["ts"].isNull(), F.lit(INVALID_TIME)))
    if reject is not None:
        error = F.coalesce(reject, error)
    out = df.withColumn("error", error)
    return out.select(
        *[c for c in df.columns if c not in EVENT_COLUMNS and c != "_captured"],
        F.col("error").isNull().alias("accepted"),
        "error",
        "event_name",
        F.when(F.col("error").isNull(), parsed["ts"]).alias("captured_at"),
        "site",
        "app",
        "user",
        F.when(F.col("properties").isNull() | (F.col("properties") == ""), F.lit("{}"))
        .otherwise(F.col("properties"))
        .alias("properties"),
    )


def ingest_single(payloads: DataFrame, zone: str = "UTC") -> DataFrame:
    """One accepted or rejected row per landed single-event request."""
    requests = landed_once(payloads).select("request_id", "client", "received_at", *EVENT_COLUMNS)
    return validate_and_normalise(requests, zone)


def last_of_each_key(fields: Column) -> Column:
    """A map read from JSON without the entries that a later one of the same key replaces."""
    names = F.map_keys(fields)
    return F.map_from_entries(F.filter(F.map_entries(fields), lambda field, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), field["key"])))


def split_bulk(bulk: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per list element of each landed bulk request.

    The body is parsed as a variant.  A body that is not a JSON list, or has
    text after its list, gives one rejected row with a null pos; '[]' gives no
    rows; an element that is not a JSON object is rejected with null fields.
    Object fields are read by exact name: strings as they are, other JSON
    values as their JSON text; of a repeated field the last one counts.
    """
    # only a text that is one whole JSON value leaves the mark behind it readable
    marked = F.from_json(F.concat(F.lit('{"list":'), "events", F.lit(',"end":0}')), "list array<string>, end int", STRICT_JSON)
    strict = F.try_variant_get(F.try_parse_json("events"), "$", "array<variant>")
    # a variant takes no object with a repeated key: such a body is read element by element
    single_keys = F.transform("marked.list", lambda text: F.try_parse_json(F.coalesce(
        F.to_json(last_of_each_key(F.from_json(text, "map<string,string>", STRICT_JSON))), text)))
    # parse once per request, before exploding: anything computed beside the generator
    # would be evaluated again for every element
    # few bytes can hold many events: dealt by number, requests aren't gathered into one task for being small
    tasks = int(bulk.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = landed_once(bulk.repartition(tasks, "request_id")).select(
        "request_id", "client", "received_at", "events", marked.alias("marked"))
    lists = requests.select("request_id", "client", "received_at", F.when(
        F.col("marked.end") == 0, F.coalesce(strict, single_keys)).alias("elements")).withColumn(
        "is_list", F.col("elements").isNotNull()
    )
    exploded = lists.select(
        "request_id",
        "client",
        "received_at",
        "is_list",
        F.posexplode(F.coalesce("elements", F.array(F.lit(None).cast("variant")))).alias("pos", "element"),
    )
    is_object = F.try_variant_get("element", "$", "map<string,variant>").isNotNull()
    fields = [
        F.when(is_object, F.try_variant_get("element", f"$.{name}", "string")).alias(name)
        for name in EVENT_COLUMNS
    ]
    rows = exploded.select(
        "request_id",
        F.when(F.col("is_list"), F.col("pos").cast("int")).alias("pos"),
        "client",
        "received_at",
        F.when(~F.col("is_list"), F.lit(NOT_A_LIST)).when(~is_object, F.lit(NOT_AN_OBJECT)).alias("prior_error"),
        *fields,
    )
    out = validate_and_normalise(rows, zone, reject=F.col("prior_error"))
    return out.drop("prior_error")


def quota_marks(payloads: DataFrame, bulk: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rank each distinct request within its client, endpoint and epoch-aligned window.

    Windows are 600 s for single and 3,600 s for bulk requests; a request
    counts once however often it landed and whatever its list length.  The
    window partition key spreads a hot client over its windows.
    """
    single = landed_once(payloads).select(
        F.lit("single").alias("endpoint"), "request_id", "client", "received_at",
        F.lit(WINDOW_SECONDS["single"]).alias("window_seconds"),
    )
    many = landed_once(bulk).select(
        F.lit("bulk").alias("endpoint"), "request_id", "client", "received_at",
        F.lit(WINDOW_SECONDS["bulk"]).alias("window_seconds"),
    )
    window_micros = F.col("window_seconds").cast("bigint") * F.lit(1_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("received_at") / window_micros).cast("bigint") * window_micros)
    requests = single.unionByName(many).withColumn("window_start", start)
    order = Window.partitionBy("client", "endpoint", "window_start").orderBy("received_at", "request_id")
    ranked = requests.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.select(
        "endpoint", "request_id", "client", "received_at", "window_start", "rank",
        (F.col("rank") > F.lit(limit)).alias("over_quota"),
    )


def all_ingested(payloads: DataFrame, bulk: DataFrame, zone: str = "UTC") -> DataFrame:
    """Single and bulk results in one shape: endpoint, request_id, pos and the event row."""
    single = ingest_single(payloads, zone).withColumn("endpoint", F.lit("single")).withColumn("pos", F.lit(0))
    many = split_bulk(bulk, zone).withColumn("endpoint", F.lit("bulk"))
    cols = ["endpoint", "request_id", "pos", "client", "received_at", "accepted", "error", *EVENT_COLUMNS]
    return single.select(*cols).unionByName(many.select(*cols))


def accepted_events(payloads: DataFrame, bulk: DataFrame, zone: str = "UTC") -> DataFrame:
    """Accepted events of both endpoints, one per request or list element."""
    return all_ingested(payloads, bulk, zone).where("accepted").drop("accepted", "error")


def reject_report(ingested: DataFrame) -> DataFrame:
    """Per request with at least one rejected row: its failures ordered by pos, failed and total.

    A request's rows are bounded by its own list, so the per-request list is
    the natural output size, not an unbounded group.
    """
    failure = F.struct(
        F.col("pos").cast("int").alias("pos"), "event_name", "site", "app", "user",
        F.col("error").alias("error"),
    )
    grouped = ingested.groupBy("endpoint", "request_id").agg(
        F.first("client").alias("client"),
        F.first("received_at").alias("received_at"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
        F.array_sort(F.collect_list(F.when(~F.col("accepted"), failure))).alias("failures"),
    )
    return grouped.where("failed > 0").select(
        "endpoint", "request_id", "client", "received_at", "failed", "total", "failures"
    )


def apply_quota(ingested: DataFrame, marks: DataFrame) -> DataFrame:
    """Replace every row of an over-quota request by one rejected row per request."""
    over = marks.where("over_quota").select("endpoint", "request_id")
    kept = ingested.join(over, ["endpoint", "request_id"], "left_anti")
    refused = marks.where("over_quota").select(
        "endpoint",
        "request_id",
        F.when(F.col("endpoint") == "single", F.lit(0)).cast("int").alias("pos"),
        "client",
        "received_at",
        F.lit(False).alias("accepted"),
        F.lit(OVER_QUOTA).alias("error"),
        *[F.lit(None).cast("timestamp" if c == "captured_at" else "string").alias(c) for c in EVENT_COLUMNS],
    )
    return kept.unionByName(refused)


def stamp_ids(events: DataFrame, tenant: str, stream: str, high_water: tuple[int, int] | None = None) -> DataFrame:
    """Arrival-based log ids: id_ms = received_at in epoch ms, id_seq from 0 within the ms.

    Events are ordered by received_at, request_id, pos (then endpoint).  When
    the stream already holds entries, ids below its high-water mark are raised
    to it and continue its sequence, so new entries always sort last.  The
    common case partitions the sequence window by millisecond, which spreads
    evenly; raised (late) events are ranked by one global sort instead of a
    single millisecond partition.
    """
    order_cols = [F.col("received_at"), F.col("request_id")]
    if "pos" in events.columns:
        order_cols.append(F.col("pos"))
    if "endpoint" in events.columns:
        order_cols.append(F.col("endpoint"))
    ms = F.unix_millis("received_at")
    df = events.withColumn("tenant", F.lit(tenant)).withColumn("stream", F.lit(stream))
    if high_water is None:
        df = df.withColumn("id_ms", ms)
        w = Window.partitionBy("tenant", "stream", "id_ms").orderBy(*order_cols)
        df = df.withColumn("id_seq", (F.row_number().over(w) - 1).cast("bigint"))
    else:
        hw_ms, hw_seq = high_water
        df = df.withColumn("raised", ms <= F.lit(hw_ms))
        on_time = df.where(~F.col("raised")).withColumn("id_ms", ms)
        w = Window.partitionBy("tenant", "stream", "id_ms").orderBy(*order_cols)
        on_time = on_time.withColumn("id_seq", (F.row_number().over(w) - 1).cast("bigint"))
        late = df.where(F.col("raised")).withColumn("id_ms", F.lit(hw_ms).cast("bigint"))
        late = rank_in_order(late, order_cols, "late_rank")
        late = late.withColumn("id_seq", F.lit(hw_seq).cast("bigint") + F.col("late_rank")).drop("late_rank")
        df = on_time.unionByName(late).drop("raised")
    return df.withColumn("entry_id", entry_id("id_ms", "id_seq"))


def rank_in_order(df: DataFrame, order_cols: list[Column], name: str) -> DataFrame:
    """Global 1-based rank by received_at and ties without one all-rows partition.

    Rows are counted per arrival second (a small aggregate), the counts are
    turned into running offsets, and each row's rank is its offset plus its
    row number inside its second.  Only the per-second counts pass through a
    single partition.
    """
    second = F.floor(F.unix_micros("received_at") / F.lit(1_000_000)).cast("bigint")
    keyed = df.withColumn("rank_second", second)
    counts = keyed.groupBy("rank_second").agg(F.count(F.lit(1)).alias("rows_in_second"))
    running = Window.orderBy("rank_second").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("rank_offset", F.coalesce(F.sum("rows_in_second").over(running), F.lit(0)))
    local = Window.partitionBy("rank_second").orderBy(*order_cols)
    keyed = keyed.withColumn("rank_local", F.row_number().over(local))
    joined = keyed.join(offsets.select("rank_second", "rank_offset"), "rank_second")
    return joined.withColumn(name, (F.col("rank_offset") + F.col("rank_local")).cast("bigint")).drop(
        "rank_second", "rank_offset", "rank_local"
    )
