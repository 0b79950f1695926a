"""Benchmark decontamination: a positional inverted index of the corpus, searched from the rarest benchmark terms.

1. Count the benchmark's terms over the whole corpus.
2. In every window of a benchmark item choose the two rarest places; store the
   postings (term, document, place) of those terms only.
3. Shift each posting by its term's place in the item.  Postings of one item
   that agree on where the item would start are an exact-phrase candidate;
   ones that agree to within `slop` words are a proximity match.
4. Compare the candidates' words with the item's, and mark the document words
   that lie in a whole matching window.

All steps are DataFrame operations.  Words are lower-cased (A-Z) runs of
digits, letters and characters beyond ASCII.

Defined results: a null text has no words; an item without words matches
nothing, one shorter than a window must match whole; repeated items count once
per id, and null ids are not listed; documents that repeat a key are judged
each by its own text; empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import staged

WINDOW = 10
SLOP = 5
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """A text's words; texts of ASCII alone take the faster lower-casing."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.coalesce(F.filter(F.split(lowered, NOT_WORD), lambda w: w != ""), F.array().cast("array<string>"))


def _rarest(words: Column, counts: Column) -> Column:
    """Places of the two rarest words of every window."""
    places = F.transform(counts, lambda n, i: F.struct(n.alias("n"), i.alias("at")))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)))
    chosen = F.transform(starts, lambda s: F.slice(F.sort_array(F.slice(places, s + 1, WINDOW)), 1, 2)["at"])
    return F.array_distinct(F.flatten(chosen))


def search(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
           item: str = "item_id", item_text: str = "text", slop: int = SLOP) -> DataFrame:
    """One row per document and item start found: document key and text hash, the item, `start`, and whether `exact`."""
    docs = documents.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("hash"),
                            words_of(F.col(f"`{text}`")).alias("words"))
    items = staged(benchmark.select(F.col(f"`{item}`").alias("item"), words_of(F.col(f"`{item_text}`")).alias("words"))
                   .where(F.size("words") > 0).distinct(), "benchmark")
    terms = staged(items.select(F.explode("words").alias("word")).distinct(), "benchmark-terms")
    seen = docs.select(F.explode("words").alias("word")).join(terms, "word").groupBy("word").count()
    counted = items.select("item", F.col("words").alias("item_words"), F.posexplode("words").alias("at", "word")).join(
        seen, "word", "left")
    listed = F.sort_array(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("n"))))["n"]
    ranked = counted.groupBy("item", "item_words").agg(listed.alias("counts"))
    anchors = staged(ranked.select("item", "item_words", F.explode(_rarest(F.col("item_words"), F.col("counts")))
                                   .alias("at")).withColumn("word", F.get("item_words", F.col("at"))), "anchors")
    anchor_terms = anchors.select("word").distinct()
    postings = staged(docs.select("key", "hash", F.posexplode("words").alias("place", "word")).join(
        anchor_terms, "word"), "postings")
    # Rows carry a passage's hash; its words are joined to the few matches at the end.
    passage = F.xxhash64("item", "item_words").alias("passage")
    located = anchors.select("word", "at", passage, (F.size("item_words") == 1).alias("single"))
    placed = postings.join(located, "word").select(
        "key", "hash", "passage", "single", "at", (F.col("place") - F.col("at")).alias("start"))
    found = placed.groupBy("key", "hash", "passage", "single", "start").agg(
        F.min("at").alias("low"), F.max("at").alias("high"))
    exact = (F.col("low") < F.col("high")) | F.col("single")
    # Starts within `slop` words lie in one stretch or in neighbouring ones, so a lone place also enters the next
    # stretch.  A stretch holds at most 2 * slop starts of a passage; a pair counts where its later start belongs.
    width = max(slop, 1)
    own = F.floor(F.col("start") / width)
    lone = F.when(~exact, F.struct("start", F.col("low").alias("at"), (own == F.col("stretch")).alias("own")))
    near = found.withColumn("stretch", F.explode(F.when(exact, F.array(own)).otherwise(F.array(own, own + 1)))).groupBy(
        "key", "hash", "passage", "stretch").agg(
        F.collect_set(F.when(exact, F.col("start"))).alias("starts"), F.collect_list(lone).alias("lone"))
    close = F.exists("lone", lambda b: b["own"] & F.exists("lone", lambda a: (a["at"] != b["at"]) & (
        a["start"] < b["start"]) & (b["start"] - a["start"] <= slop)))
    passages = items.select("item", F.col("words").alias("item_words")).withColumn("passage", passage)
    return near.where((F.size("starts") > 0) | close).join(passages, "passage").select(
        "key", "hash", "item", "item_words", "starts")


def _covered(words: Column, match: Column) -> Column:
    """Places of a document that lie in a matching window of one item put at one start."""
    item, start = match["item_words"], match["start"]
    width = F.least(F.size(item), F.lit(WINDOW))
    windows = F.filter(F.sequence(F.lit(0), F.size(item) - width),
                       lambda w: (start + w >= 0) & (F.slice(item, w + 1, width) == F.slice(
                           words, F.greatest(start + w, F.lit(0)) + 1, width)))
    return F.array_distinct(F.flatten(F.transform(windows, lambda w: F.sequence(start + w, start + w + width - 1))))


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", slop: int = SLOP) -> DataFrame:
    """Every document as struct `row` with n_words, n_hit (words in benchmark windows), `items` (ids whose windows
    occur, as sorted text), n_near (items with their rarest terms close together) and contaminated."""
    matches = search(documents, benchmark, key, text, item, item_text, slop)
    per_item = F.struct("item", "item_words", "starts")
    grouped = staged(matches.groupBy("key", "hash").agg(
        F.collect_list(F.when(F.size("starts") > 0, per_item)).alias("found"),
        F.count_distinct("item").alias("n_near")), "matches")
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    # texts move once, whatever the number of matches; they are split into words where they arrive
    joined = rows.join(grouped.hint("merge"), F.col(f"row.`{key}`").eqNullSafe(F.col("key"))
                       & (F.xxhash64(F.col(f"row.`{text}`")) == F.col("hash")), "left").withColumn(
        "words", words_of(F.col(f"row.`{text}`")))
    placed = F.flatten(F.transform("found", lambda m: F.transform(m["starts"], lambda s: F.struct(
        m["item"].alias("item"), m["item_words"].alias("item_words"), s.alias("start")))))
    hits = F.transform(placed, lambda m: F.struct(m["item"].alias("item"), _covered(F.col("words"), m).alias("places")))
    marked = joined.withColumn("hits", F.filter(hits, lambda h: F.size(h["places"]) > 0))
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item"].cast("string")),
                                                 lambda i: i.isNotNull())))
    hit = F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["places"])))), F.lit(0))
    return marked.select(
        "row", F.size("words").cast("bigint").alias("n_words"), F.greatest(hit, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")).withColumn("contaminated", F.col("n_hit") > 0)
