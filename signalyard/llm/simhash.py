"""SimHash near-dedup: 64-bit fingerprints linked by tiled exact comparison.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it.  Equal fingerprints are one.  Distinct ones are laid out in tiles by
the population counts of their four 16-bit quarters: fingerprints within
`radius` bits differ by at most `radius` in those counts together, so only
tiles whose counts lie that near are compared, each pair of tiles with numpy's
exclusive-or and bit counts.  No link is missed and none is approximate.

Tiles are split into parts of about `TILE` fingerprints, so a task's memory is
bounded however many fingerprints share their counts.  A compared pair of
parts gives a spanning forest of its links instead of all pairs.

Defined results: a null text, or one without words, has fingerprint zero and
links like any other; null keys are never a component's name unless all its
keys are null; repeated rows share a component; an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.components import components
from signalyard.llm.staging import staged

TILE = 4096
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
VOTE_ROWS = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text: lower-case A-Z, words at ASCII white space, shingles of `shingle` words."""
    words = (text or "").encode().translate(LOWER).split()  # bytes split at exactly the six ASCII white-space characters
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    first, last = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), VOTE_ROWS):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(first[at:at + VOTE_ROWS], last[at:at + VOTE_ROWS], strict=True)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(first), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, fingerprint as a signed long) of every row."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(v.as_py(), shingle) for v in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["key", "fingerprint"])

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(vote, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint bigint")


def forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links between two tiles (or within one) that join all that lies within `radius`, at most one per member."""
    nodes = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    group, links = np.arange(len(nodes)), []
    for at in range(0, len(left), 128):
        near = np.bitwise_count(left[at:at + 128, None] ^ other[None, :]) <= radius
        if right is None:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        for i in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[i]) + shift
            groups, first = np.unique(group[found], return_index=True)
            apart = groups != group[at + i]
            if apart.any():
                links += [(int(nodes[at + i]), int(nodes[found[k]])) for k in first[apart]]
                group[np.isin(group, groups)] = group[at + i]
    return links


def _near_counts(radius: int) -> list[tuple[int, ...]]:
    """Differences of quarter counts that fingerprints within `radius` can have, one of each opposite pair."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    return [s for s in steps if s >= (0, 0, 0, 0)]


def near_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within `radius` bits of each other."""
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    counted = distinct.select("fingerprint", F.array(*quarters).alias("counts"))
    # At most 17 ** 4 rows, however many fingerprints there are.
    parts = counted.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    steps = _near_counts(radius)
    meetings = parts.select("counts", "parts", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("s"))
    meetings = meetings.select("counts", "parts", F.zip_with("counts", "s", lambda a, b: a + b).alias("other"))
    meetings = meetings.join(parts.toDF("other", "other_parts"), "other")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = counted.join(parts, "counts").groupBy("counts", part.alias("part")).agg(
        F.collect_list("fingerprint").alias("tile"))
    # Every part of one tile meets every part of the other; within a tile each two parts meet once.
    pairs = meetings.select("counts", "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                            "other_parts")
    pairs = pairs.select("counts", "other", "part",
                         F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("other_part"))
    pairs = pairs.where((F.col("counts") != F.col("other")) | (F.col("part") <= F.col("other_part")))
    met = pairs.join(tiles, ["counts", "part"]).join(
        tiles.toDF("other", "other_part", "other_tile"), ["other", "other_part"])
    same = (F.col("counts") == F.col("other")) & (F.col("part") == F.col("other_part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                a = left.values.to_numpy().view(np.uint64)
                links += forest(a, right.values.to_numpy().view(np.uint64) if right.is_valid else None, radius)
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return met.select("tile", F.when(~same, F.col("other_tile")).alias("other_tile")).mapInArrow(
        compare, "a bigint, b bigint")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2,
                    tile: int = TILE) -> DataFrame:
    """`key`, fingerprint (16 hexadecimal digits) and component_id (the smallest key reachable by links) of every row."""
    rows = staged(fingerprints(df, key, text, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    linked = components(near_links(distinct.select("fingerprint"), radius, tile))
    groups = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root"))
    names = groups.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = groups.join(names, "root").select("fingerprint", "component_id")
    text_form = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(named, "fingerprint").select(
        F.col("key").alias(key), text_form.alias("fingerprint"), "component_id")
