"""Merkle manifest: one root for a whole dataset, and a proof for each of its rows.

A row's leaf is the SHA-256 of its columns.  Leaves of a group, in key order,
are hashed in pairs until one node is left, the group's subroot; subroots, in
group order, are hashed in the same way into the root.

Nodes are handled in aligned blocks of `BLOCK`.  A block keeps each level as one
string of digests side by side: a parent is the hash of a substring of two
digests' width, and a node's sibling is the digest beside it.  Blocks' tops are
the nodes of the next tier, so a group of any size spreads over many tasks, and
each tier is `BLOCK` times smaller than the one below.

Defined results: null values have a mark of their own, so they differ from
empty text; rows with a null key come first; rows that share a key are ordered by
their leaves, and equal rows are leaves each; a null group comes first; an empty
table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import placed, staged

DIGEST = 64  # characters of a SHA-256 digest in hex
LEVELS = 8
BLOCK = 1 << LEVELS
STEPS = "array<struct<left:string,right:string>>"


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each written with its length so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof(steps: Column) -> Column:
    """All siblings on a leaf's way up, one after the other."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _digest_at(level: Column, place: Column) -> Column:
    """The digest at a place of a level, empty where there is none."""
    return F.when(place >= 0, F.substring(level, place * DIGEST + 1, F.lit(DIGEST))).otherwise(F.lit(""))


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(
        F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "")


def _steps(levels: Column, place: Column) -> Column:
    """Siblings within a block, from a node up to just below the block's top."""
    def step(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        odd = at % 2 == 1
        return F.struct(F.when(odd, _digest_at(level, at - 1)).otherwise(F.lit("")).alias("left"),
                        F.when(odd, F.lit("")).otherwise(_digest_at(level, at + 1)).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _climbed(nodes: DataFrame, close: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes (group, place, size, digest, row) with subroot, root and the steps up to the root.

    `size` is the number of nodes of the group in this tier.  `close` gives the same for subroots alone.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return close(nodes)
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("group", F.shiftright("place", LEVELS).alias("block")).agg(
        F.first("size").alias("size"), members.alias("nodes"))
    # a group of several blocks takes every level in each; a group of one block stops at one node
    height = F.when(F.col("size") > BLOCK, LEVELS).when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    lowest = F.array(F.array_join("nodes.digest", ""))
    levels = F.when(height > 0, F.aggregate(F.sequence(F.lit(1), height), lowest, lambda found, _: F.concat(
        found, F.array(_parents(F.element_at(found, -1)))))).otherwise(lowest)
    stored = staged(blocks.withColumn("levels", levels), "tree-blocks")
    tops = stored.select("group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         F.element_at("levels", -1).alias("digest"), F.lit(None).cast("string").alias("row"))
    above = _climbed(tops, close).select(F.col("group").alias("top_group"), F.col("place").alias("top"), "subroot",
                                         "root", F.col("steps").alias("above"))
    joined = stored.join(above, F.col("group").eqNullSafe(F.col("top_group")) & (F.col("block") == F.col("top")))
    each = joined.select("group", "subroot", "root", "above", "levels", F.explode("nodes").alias("node"))
    own = _steps(F.col("levels"), F.col("node.place") % BLOCK)
    return each.select("group", "node.place", "node.digest", "node.row", "subroot", "root",
                       F.concat(own, "above").alias("steps"))


def _last(nodes: DataFrame) -> DataFrame:
    return nodes.select("group", "place", "digest", "row", F.col("digest").alias("subroot"),
                        F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))


def _joined_groups(subroots: DataFrame) -> DataFrame:
    """Subroots with the root above them all."""
    found = staged(subroots, "subroots")
    ordered = placed(found.select("group", "digest"), F.asc_nulls_first("group"))
    above = _climbed(ordered.select(F.lit(0).alias("group"), "place", F.lit(found.count()).alias("size"), "digest",
                                    F.struct("group").alias("row")), _last)
    roots = above.select(F.col("row.group").alias("of"), "root", "steps")
    return found.join(roots, F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "place", "digest", "row", F.col("digest").alias("subroot"), "root", "steps")


def manifest(df: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang") -> DataFrame:
    """The rows with subroot, root and `steps`: the siblings beside each node from the leaf to the root.

    `df` holds a column of leaves and what is to be kept beside them: pass keys and digests, not whole texts.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    rows = staged(df.select(F.struct(*columns).alias("row"), F.col(f"`{group}`").alias("group"),
                            F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"),
                            F.monotonically_increasing_id().alias("at")), "leaves")
    ordered = placed(rows, F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest"), F.asc("at"))
    spans = ordered.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    nodes = ordered.join(spans.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "group", (F.col("place") - F.col("first")).alias("place"), "size", "digest", "row")
    return _climbed(nodes, _joined_groups).select("row.*", "subroot", "root", "steps")


def verified(rows: DataFrame, received: str = "received", leaf: str = "leaf") -> DataFrame:
    """Manifest rows checked against the leaves of a received copy: proof_sha256, folded_root and verified."""
    root = folded(F.col(f"`{received}`"), F.col("steps"))
    checked = rows.select("*", F.sha2(proof(F.col("steps")), 256).alias("proof_sha256"), root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root")).drop("steps")
