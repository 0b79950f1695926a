"""The Merkle manifest against a plain tree, over rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from signalyard.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            paths[i].append(nodes[other] if other < len(nodes) else "")
            at[i] = place // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 3}, {"en": 700, "de": 257, "fr": 1, "é": 256, "": 5, None: 2}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 + k, lang, None if i % 5 == 0 else f"téxt {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    groups = {}
    for key, lang, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((key, leaf(key, lang, text)))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = [tree([d for _, d in groups[g]]) for g in langs]
    root, above = tree([r for r, _ in subtrees])
    expected = {(g, key, d, sub, root, digest(*path, *above[i]))
                for i, (g, (sub, paths)) in enumerate(zip(langs, subtrees)) for (key, d), path in zip(groups[g], paths)}

    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(4)
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text"))
    leaves = df.select("doc_id", "lang", merkle_manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"),
                       merkle_manifest.leaf(F.col("doc_id"), F.col("lang"), changed).alias("received"))
    got = merkle_manifest.verified(merkle_manifest.manifest(leaves)).collect()
    assert {(r.lang, r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected
    assert len(got) == len(rows)
    for r in got:
        assert r.verified == (r.doc_id % 3 != 0) == (r.folded_root == r.root)


def test_repeated_and_missing_keys(spark):
    rows = [(None, "en", "b"), (None, "en", "a"), (1, "en", "x"), (1, "en", "x"), (1, "en", "w")]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    leaves = df.select("*", merkle_manifest.leaf(F.col("text")).alias("leaf")).drop("text").withColumn("received", F.col("leaf"))
    got = merkle_manifest.verified(merkle_manifest.manifest(leaves))
    order = sorted(leaf(v) for v in "ab") + sorted(leaf(v) for v in "xxw")
    assert {r.root for r in got.collect()} == {tree(order)[0]}
    assert got.where("verified").count() == 5


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, lang string, leaf string, received string")
    assert merkle_manifest.verified(merkle_manifest.manifest(df)).count() == 0
