"""Importance resampling: draw the documents that look most like a target collection.

A text's features are its runs of one to three words, each known by the CRC-32
of its bytes: the value of a longer run continues from that of the shorter
one, so no run is ever spelled out.  Features fall into `BUCKETS` buckets.

1. Count every bucket over all documents and over the target.  Each task adds up
   its own counts first, so at most `BUCKETS` rows a task are exchanged.
2. A bucket's gain is the logarithm of how much commoner it is in the target; a
   document's weight is the sum of its features' gains.
3. Adding Gumbel noise to the weights and taking the highest draws without
   replacement, in proportion to the exponential of the weight.  The noise
   comes from a hash of the key, so a repeated run draws the same documents.

Ranks come from a distributed sort: no task and no driver holds the drawn rows.

Defined results: a null text has no words; a text of too few words is scored
but never drawn; rows that share a key and text tie, and take neighbouring ranks; a
null key is hashed as an empty one and comes after others of its score; an
empty table gives an empty table, and an empty target only lowers what is common.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.byte_words import words_in_pieces
from signalyard.llm.staging import placed, staged

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42


def buckets(text: str | None) -> Iterator[list[int]]:
    """The bucket of every run of one to three words, in lists of bounded size."""
    last: list[bytes] = []
    for found in words_in_pieces(text):
        words, known = last + found, len(last)
        next_words = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, next_words[1:], ones))
        threes = map(crc32, next_words[2:], twos)
        runs = chain(ones[known:], twos[max(known - 1, 0):], threes)
        yield [run % BUCKETS for run in runs]
        last = words[-2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[int] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for found in buckets(text.as_py()):
                seen.update(found)
    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())],
                                     names=["bucket", "n"])


def bucket_counts(df: DataFrame, text: str = "text") -> Counter[int]:
    """How many features of a table fall into each bucket; `BUCKETS` numbers at most reach the driver."""
    counts = df.select(F.col(f"`{text}`").alias("text")).mapInArrow(_count, "bucket int, n bigint")
    return Counter({row["bucket"]: row["n"] for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def gains(source: Counter[int], target: Counter[int]) -> list[int]:
    """Every bucket's gain, in thousandths."""
    all_source, all_target = float(source.total() + BUCKETS), float(target.total() + BUCKETS)
    return [math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target)))
            for b in range(BUCKETS)]


def noise(key: str, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, from a hash of the key."""
    part = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))


def weighed(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
            seed: int = SEED) -> DataFrame:
    """Every row as (key, n_words, n_features, weight, score)."""
    shared = df.sparkSession.sparkContext.broadcast(gains(bucket_counts(df, text), bucket_counts(target, target_text)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value.__getitem__
        for batch in batches:
            sizes, weights, scores = [], [], []
            for name, value in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                size = weight = 0
                for found in buckets(value.as_py()):
                    size += len(found)
                    weight += sum(map(gain, found))
                sizes.append(size)
                weights.append(weight)
                scores.append(weight + noise(name or "", seed))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (sizes, weights, scores)]],
                names=["key", "n_features", "weight", "score"])

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{key}`").cast("string").alias("name"),
                     F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(weigh, f"key {kind}, n_features bigint, weight bigint, score bigint")
    # n words have n runs of one, n - 1 of two and n - 2 of three
    n_words = F.when(F.col("n_features") > 1, (F.col("n_features") / 3).cast("bigint") + 1).otherwise(F.col("n_features"))
    return found.withColumn("n_words", n_words)


def ranked(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
           percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """`key`, n_words, n_features, weight, score and rank (1 for the first drawn, null if not drawn) of every row."""
    scored = staged(weighed(df, target, key, text, target_text, seed).withColumn("at", F.monotonically_increasing_id()),
                    "weighed")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    order = placed(scored, enough.desc(), F.desc("score"), F.asc_nulls_last("key"), F.asc("at"))
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return order.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(df: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents themselves, every column unchanged; keys must tell rows apart."""
    chosen = ranked(df, target, key, **options).where("rank IS NOT NULL").select(F.col(f"`{key}`"))
    return df.join(chosen, key, "left_semi")
