"""Line dedup: remove lines that an earlier line of the corpus repeats, exactly or but for one edit.

The edit bound is an eighth of a line.  Lines of eight words or more may differ
in one word (changed, added or left out); shorter lines of eight characters or
more in one character that is no digit, so numbered headings stay apart; lines
shorter still only count as repeats when they are equal.  White space between
words is not compared.

Equal lines are found by hash.  Two lines one edit apart agree in their first or
their second half, so lines that share such a half with another give the
variants of their other half with one unit left out, as hashed keys.  Lines with
an equal variant are compared in full, and the later one goes.

Order is that of the key, then of the lines in the text.  A line goes when any
earlier line is within the bound, whether or not that one stays itself.  Blank
lines stay.

The texts are stored in buckets of their row number, so the two joins that need
them move line numbers and never texts.

Defined results: a null text has no lines and stays null; rows with a null key
come last; of rows that repeat a key and text only one keeps its lines; a
document whose lines all went has an empty text; an empty table gives an empty
table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import in_buckets, staged

UNITS = 8  # one edit in so many words or characters
WORD = r"[^\x20\x09-\x0D]+"
FIND_WORDS = re.compile(WORD).findall
BATCH_LINES = 20_000
PRIME, BASE = (1 << 61) - 1, 0x1A2B3C4D5E6F789
digest = xxhash.xxh3_64_intdigest


def units(words: list[str]) -> Sequence[str]:
    """What edits of a line are counted in: its words, or the characters of a short line."""
    return words if len(words) >= UNITS else " ".join(words)


def within_one_edit(a: str, b: str) -> bool:
    """Whether two lines differ by at most one unit changed, added or left out."""
    x, y = sorted((units(FIND_WORDS(a)), units(FIND_WORDS(b))), key=len, reverse=True)
    if x == y:
        return True
    if type(x) is not type(y) or len(x) > len(y) + 1 or len(y) < UNITS - (len(x) > len(y)):
        return False
    at = next((i for i, (v, w) in enumerate(zip(x, y, strict=False)) if v != w), len(y))
    edited = x[at] + (y[at] if len(x) == len(y) else "")
    return x[at + 1:] == y[at + (len(x) == len(y)):] and (isinstance(x, list) or not any(map(str.isdigit, edited)))


def _halves(line: Sequence[str]) -> list[int]:
    """Hashes of the halves shared with a line one edit away: its own length's first and second, then a longer line's."""
    joined, n, kind = " ".join if isinstance(line, list) else str, len(line), isinstance(line, list)
    half, longer_half = n // 2, (n + 1) // 2
    first, second = joined(line[:half]), joined(line[half:])
    longer_first = first if half == longer_half else joined(line[:longer_half])
    longer_second = second if half == longer_half - 1 else joined(line[longer_half - 1:])
    own, longer = 4 * n + 2 * kind, 4 * (n + 1) + 2 * kind  # seeds: lengths, units and sides never meet
    return [digest(first, own), digest(second, own + 1), digest(longer_first, longer), digest(longer_second, longer + 1)]


def _variants(line: Sequence[str], slot: int, half: int, changed: bool, longer: bool) -> tuple[list[int], list[int]]:
    """Keys and roles of the half that isn't shared.

    Role 0: a unit left out at its place (meets a unit changed there); role 1: a
    unit left out anywhere; role 2: the whole (meets role 1 of a longer line).
    Each key comes from the hashes of what stands before and after the unit, so
    the work is in proportion to the line.
    """
    middle = (len(line) + slot // 2) // 2
    other = line[middle:] if slot % 2 == 0 else line[:middle - slot // 2]
    before = [0]
    codes = [digest(unit) % PRIME for unit in other]
    for code in codes:
        before.append((before[-1] * BASE + code) % PRIME)
    if slot > 1:
        return [(before[-1] + half) % (1 << 64)], [2]
    keys, roles, after, power = [], [], 0, 1
    for i in range(len(codes) - 1, -1, -1):
        if isinstance(line, list) or not other[i].isdigit():
            rest = (before[i] * power + after) % PRIME
            if changed:
                keys.append((rest + half + (i + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
                roles.append(0)
            if longer:
                keys.append((rest + half) % (1 << 64))
                roles.append(1)
        after = (after + codes[i] * power) % PRIME
        power = power * BASE % PRIME
    return keys, roles


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of each text's equal lines: its place, a 128-bit hash of its words, and its halves."""
    for batch in batches:
        sources: list[int] = []
        places: list[int] = []
        hashes: list[bytes] = []
        halves: list[int] = []
        ends = [0]

        def rows() -> pa.RecordBatch:
            taken = batch.take(pa.array(sources, pa.int64()))
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(halves, np.uint64).view(np.int64)))
            return pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(places, pa.int32()),
                                               pa.array(hashes, pa.binary()), parts],
                                              names=["id", "key", "at", "hash", "halves"])

        for source, text in enumerate(batch.column(2)):
            seen = set()
            for at, line in enumerate((text.as_py() or "").split("\n")):
                words = FIND_WORDS(line)
                same = xxhash.xxh3_128_digest(" ".join(words)) if words else None
                if same is None or same in seen:
                    continue
                seen.add(same)
                compared = units(words)
                sources.append(source)
                places.append(at)
                hashes.append(same)
                if len(compared) >= UNITS - 1:
                    halves += _halves(compared)
                ends.append(len(halves))
                if len(places) >= BATCH_LINES:
                    yield rows()
                    sources, places, hashes, halves, ends = [], [], [], [], [0]
        yield rows()


def _read_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text and variants of each line that shares a half with another."""
    for batch in batches:
        for source in range(batch.num_rows):
            lines = batch.column(2)[source].as_py().split("\n")
            found: dict[int, tuple[list[int], list[int]]] = {}
            for want in batch.column(3)[source].as_py():
                keys, roles = found.setdefault(want["at"], ([], []))
                more = _variants(units(FIND_WORDS(lines[want["at"]])), want["slot"], want["half"], want["changed"],
                                 want["longer"])
                keys += more[0]
                roles += more[1]
            same = batch.take(pa.array([source] * len(found), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [same.column(0), same.column(1), pa.array(found, pa.int32()), pa.array([lines[at] for at in found]),
                 pa.array([np.array(k, np.uint64).view(np.int64) for k, _ in found.values()], pa.list_(pa.int64())),
                 pa.array([r for _, r in found.values()], pa.list_(pa.int8()))],
                names=["id", "key", "at", "line", "variants", "roles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_one_edit(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def _order() -> Column:
    """A line's rank in the corpus: rows with a null key come last."""
    return F.struct(F.col("key").isNull().alias("last"), "key", "id", "at")


def _near_repeats(first: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """Row and place of the distinct lines that an earlier one equals but for an edit."""
    halves = first.select("id", "at", F.posexplode("halves").alias("slot", "half"))
    own = F.count(F.when(F.col("slot") < 2, 1))
    shared = halves.groupBy("half").agg(own.alias("own"), (F.count(F.lit(1)) - own).alias("shorter")).where(
        "own > 1 or (own > 0 and shorter > 0)")
    wanted = halves.join(shared, "half").groupBy("id").agg(F.collect_list(F.struct(
        "at", "slot", "half", (F.col("own") > 1).alias("changed"), (F.col("shorter") > 0).alias("longer"))).alias("wants"))
    lines = staged(texts.join(wanted.hint("shuffle_hash"), "id").select("id", "key", "text", "wants").mapInArrow(
        _read_candidates, f"id bigint, key {kind}, at int, line string, variants array<bigint>, roles array<tinyint>"),
        "line-variants")
    variants = lines.select("id", "at", _order().alias("order"), F.inline(F.arrays_zip("variants", "roles"))).toDF(
        "id", "at", "order", "variant", "role")
    earliest = variants.groupBy("variant", "role").agg(F.min("order").alias("order"), F.count(F.lit(1)).alias("n"))
    by_variant = earliest.groupBy("variant").agg(F.sum("n").alias("n"), *[
        F.min(F.when(F.col("role") == r, F.col("order"))).alias(f"e{r}") for r in range(3)]).where("n > 1")
    partner = F.when(F.col("role") == 0, F.col("e0")).when(F.col("role") == 1, F.col("e2")).otherwise(F.col("e1"))
    pairs = variants.join(by_variant, "variant").withColumn("earlier", partner).where(F.col("earlier") < F.col("order"))
    pairs = pairs.select("id", "at", F.col("earlier.id").alias("id2"), F.col("earlier.at").alias("at2")).distinct()
    text = lines.select("id", "at", "line")
    both = pairs.join(text, ["id", "at"]).join(text.toDF("id2", "at2", "line2"), ["id2", "at2"])
    return both.select("id", "at", "line", "line2").mapInArrow(_verify, "id bigint, at int").distinct()


def without_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows as struct `row`, with `text` (what stays of the text), n_lines and n_kept (lines with a word)."""
    rows = in_buckets(df)
    kind = df.schema[key].dataType.simpleString()
    texts = rows.select("id", F.col(f"row.`{key}`").alias("key"), F.col(f"row.`{text}`").alias("text"))
    lines = texts.where("text is not null").mapInArrow(
        _read_lines, f"id bigint, key {kind}, at int, hash binary, halves array<bigint>")
    distinct = lines.groupBy("hash").agg(F.min(F.struct(_order().alias("order"), "halves")).alias("x"))
    first = staged(distinct.select("x.order.id", "x.order.at", "x.halves"), "first-lines")
    kept = first.join(_near_repeats(first, texts, kind), ["id", "at"], "left_anti").groupBy("id").agg(
        F.collect_list("at").alias("kept"))
    parts = rows.join(kept.hint("shuffle_hash"), "id", "left").withColumn("lines", F.split(F.col(f"row.`{text}`"), "\n"))
    blank = F.filter(F.transform("lines", lambda line, i: F.when(~line.rlike(WORD), i)), lambda i: i.isNotNull())
    places = F.sort_array(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank))
    n_lines = F.size("lines") - F.size(blank)
    return parts.select("row", F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("text"),
                        F.coalesce(n_lines, F.lit(0)).alias("n_lines"),
                        F.coalesce(F.size("kept"), F.lit(0)).alias("n_kept"))
