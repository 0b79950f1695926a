"""Secret scans: credential-like spans, told apart by how many repositories and owners hold the same one.

Spans are found with built-in regular expressions.  The hashes of all credentials,
without the names and separators around them, are then counted over the whole corpus: a value that several owners hold, or
many repositories of one owner, is a copied example; any other looks live.  A further kind of
span, long tokens that mix digits with letters of both cases, is reported only
when it looks live.  Places come from running sums over a text's matches, so the work is in
proportion to the text.

Kinds: `assign` (a named value such as password=...), `access` (cloud access
keys), `hex` (long hexadecimal strings), `mixed` (see above).  A span is
kind:start:end in characters, its end exclusive.

Defined results: a null text is empty; a null owner counts as one owner;
repeated rows are reported each, and count as one repository; an empty table
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.staging import staged

MAX_LIVE_OWNERS = 1
MAX_LIVE_REPOSITORIES = 5
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TOKEN = "[A-Za-z0-9+/_=-]"
#: Kind, pattern, the group whose length counts, and its least length.
KINDS = (
    ("assign", ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("mixed", rf"(?<!{TOKEN})(?={TOKEN}*[0-9])(?={TOKEN}*[a-z])(?={TOKEN}*[A-Z]){TOKEN}{{24,}}", 0, 24),
)
#: A name that a `mixed` span takes in, as its characters include the equals sign.
NAMED = r"^[A-Za-z_][A-Za-z0-9_-]*=(?=[^=].{11})"


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern in order, each with its length and that of the text before it."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    def measured(gap: Column, m: Column) -> Column:
        credential = F.regexp_replace(m["counted"], NAMED, "") if kind == "mixed" else m["counted"]
        return F.struct(F.lit(order).alias("order"), F.char_length(gap).alias("gap"),
                        F.char_length(m["value"]).alias("length"),
                        (F.char_length(m["counted"]) >= least).alias("long_enough"), F.xxhash64(credential).alias("hash"))

    matches = F.zip_with(F.slice(between, F.lit(1), F.size(found)),
                         F.arrays_zip(found.alias("value"), counted.alias("counted")), measured)
    return F.when(F.size(found) > 0, matches).otherwise(F.array().cast(
        "array<struct<order:int,gap:int,length:int,long_enough:boolean,hash:bigint>>"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def scan(df: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
         max_live_owners: int = MAX_LIVE_OWNERS, max_live_repositories: int = MAX_LIVE_REPOSITORIES) -> DataFrame:
    """Each `key` is a repository, held by an `owner`.  Columns: `key`, the number of spans of each kind, `base_spans` (without `mixed`), `spans`, and `live_spans`."""
    body = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{owner}`").cast("string").alias("owner"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = staged(body.select(F.monotonically_increasing_id().alias("id"), "key", "owner", F.concat(*[
        _matches(F.col("text"), kind, i, *rest) for i, (kind, *rest) in enumerate(KINDS)]).alias("matches")), "matches")
    matches = rows.select("id", "key", "owner", F.posexplode("matches").alias("at", "m")).select(
        "id", "key", "owner", "at", "m.*")
    so_far = Window.partitionBy("id", "order").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("long_enough")
    spans = staged(ends.select("id", "key", "owner", "hash", (F.col("end") - F.col("length")).alias("start"), "order",
                               "end"), "spans")
    per_owner = spans.select("hash", "owner", "key").distinct().groupBy("hash", "owner").agg(
        F.count(F.lit(1)).alias("repositories"))
    spread = per_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    live = spread.select("hash", ((F.col("owners") <= max_live_owners)
                                  & (F.col("repositories") <= max_live_repositories)).alias("live"))
    kind = F.element_at(F.array(*[F.lit(k) for k, *_ in KINDS]), F.col("order") + 1)
    per_row = spans.join(live, "hash").groupBy("id").agg(F.collect_list(F.struct(
        "start", "order", "end", kind.alias("kind"), "live")).alias("spans"))
    found = rows.select("id", "key").join(per_row, "id", "left").withColumn("spans", F.coalesce(
        "spans", F.array().cast(per_row.schema["spans"].dataType)))
    base = F.filter("spans", lambda s: s["kind"] != "mixed")
    counts = [F.size(F.filter("spans", _is(kind))).cast("bigint").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select(
        F.col("key").alias(key), *counts, _listed(base).alias("base_spans"),
        _listed(F.filter("spans", lambda s: s["live"] | (s["kind"] != "mixed"))).alias("spans"),
        _listed(F.filter("spans", lambda s: s["live"])).alias("live_spans"))
