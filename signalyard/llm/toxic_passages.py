"""Toxic passages: the stretches of a text whose words speak for toxicity, and how unlikely they are by chance.

1. From labelled texts, every word gets the log-odds of toxic against clean
   texts under a Dirichlet prior made of the counts of both, lowered by `CAUTION`
   standard errors.  Words that still speak for toxicity keep that score, all others
   cost `GAP`.
2. One linear scan over a text finds all its maximal-scoring passages.
3. The score that passages of clean text reach by chance follows an
   extreme-value distribution, which rises with the length of the text.  It
   gives the chance of a text's best passages taken together, and so its score.

A word is counted once for each pair of neighbours it is found between, so
copies of a text, near ones too, speak only once.  Words are known by one of `BUCKETS`
hashes, which bounds the model.  About `TRAINING_ROWS` labelled rows at most are
learnt from, chosen by a hash of their key; every row is scored.

Defined results: a null or empty text scores as a clean one; rows with a null
key are scored but not learnt from; a key labelled twice is toxic if one label
says so, and null labels say nothing; with no toxic or no clean text to learn
from nothing is toxic; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.byte_words import words_in_pieces

BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
FOLDS = 5
PRIOR = 20_000.0  # weight of the common counts, in words; at most a quarter of what was counted
FLAT_PRIOR = 0.5  # for every word seen
CAUTION = 3.0
GAP = 0.1
CHANCE = 0.001  # a text is called toxic when clean text gives such passages less often than this


@dataclass(frozen=True)
class Model:
    """Scores of the words' hashes, and the decay of chance scores (lambda) with their scale (K)."""

    scores: np.ndarray
    decay: float
    scale: float


def word_hashes(text: str | None) -> np.ndarray:
    found = [np.fromiter(map(crc32, words), np.int64, len(words)) for words in words_in_pieces(text)]
    return (np.concatenate(found) if found else np.empty(0, np.int64)) & (BUCKETS - 1)


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Score of every hash from its counts in toxic and in clean texts."""
    both, n_toxic, n_clean = toxic + clean, toxic.sum(), clean.sum()
    scores, seen = np.full(len(both), -GAP), both > 0
    if not n_toxic or not n_clean:
        return scores
    prior = FLAT_PRIOR + min(PRIOR, both.sum() / 4) * both[seen] / both.sum()
    a, b, total = toxic[seen] + prior, clean[seen] + prior, prior.sum()
    log_odds = np.log(a / (n_toxic + total - a)) - np.log(b / (n_clean + total - b))
    sure = log_odds - CAUTION * np.sqrt(1 / a + 1 / b)
    scores[seen] = np.where((toxic[seen] > 0) & (sure > 0), sure, -GAP)
    return scores


def chance_decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(decay * scores)) = 1: how fast chance passages thin out with their score."""
    if not (scores > 0).any():
        return 1.0
    high = 1.0
    while (share * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    low = 0.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def best_passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring passages as (score, first word, word after the last), in one pass.

    Only words that score above zero can start or end a passage, so the scan steps from one to the
    next.  `left` and `right` are the running totals before and after a passage;
    `lower` points to the nearest earlier passage that starts from a lower total.
    """
    at = np.flatnonzero(scores > 0)
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    left: list[float] = []
    right: list[float] = []
    spans: list[tuple[int, int]] = []
    lower: list[int] = []
    for i in at.tolist():
        low, high, first = float(totals[i]), float(totals[i + 1]), i
        while True:
            j = len(left) - 1
            while j >= 0 and left[j] >= low:
                j = lower[j]
            if j < 0 or right[j] >= high:
                break
            low, first = left[j], spans[j][0]
            del left[j:], right[j:], spans[j:], lower[j:]
        left.append(low)
        right.append(high)
        spans.append((first, i + 1))
        lower.append(j)
    return [(b - a, *span) for a, b, span in zip(left, right, spans, strict=True)]


def chance(passages: list[float], n_words: int, model: Model) -> float:
    """How often clean text of this length holds passages as high as the best ones together."""
    log_size = math.log(max(model.scale * n_words, 1e-300))
    least, total = 0.0, 0.0
    for r, score in enumerate(sorted(passages, reverse=True), 1):
        total += model.decay * score - log_size
        if total <= 0:
            break
        # r passages whose normalised scores add up to `total`; trying several r is paid for by doubling
        log_expected = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r) + r * math.log(2)
        least = min(least, log_expected)
    return -math.expm1(-math.exp(least)) if least < 0 else 1.0


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different uses of words: a hash of the neighbours, the word's bucket and the label, in one number."""
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = word_hashes(text.as_py()).astype(np.uint64)
            around = np.concatenate([[0], words, [0]]).astype(np.uint64)
            context = (around[:-2] * np.uint64(0x9E3779B1) + around[2:] * np.uint64(0x85EBCA77)) << np.uint64(22)
            uses = np.unique(context | words << np.uint64(1) | np.uint64(toxic))
            yield pa.RecordBatch.from_arrays([pa.array(uses.view(np.int64))], names=["used"])


def train(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAINING_ROWS) -> Model:
    """Learn the word scores from the labelled rows that aren't held out; at most two counts a bucket reach the driver."""
    named = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("toxic")).dropna().where(
        ~held_out("key")).groupBy("key").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, rows / max(named.count(), 1))
    chosen = named.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    texts = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(
        F.broadcast(chosen), "key").select("text", "toxic")
    uses = texts.mapInArrow(_uses, "used bigint").distinct()
    word = F.col("used").bitwiseAND(2 * BUCKETS - 1)  # the bucket and the label
    found = uses.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(2 * BUCKETS)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    clean, toxic = counts[::2], counts[1::2]
    scores = word_scores(toxic, clean)
    smoothed = clean + FLAT_PRIOR * (scores > 0)
    expected = smoothed / max(smoothed.sum(), 1.0)
    return Model(scores.astype(np.float32), chance_decay(scores, expected), float(expected[scores > 0].sum()))


def held_out(key: str):
    """Whether a row is kept from training: one in `FOLDS` by the CRC-32 of its key."""
    return F.coalesce(F.crc32(F.encode(F.col(f"`{key}`").cast("string"), "UTF-8")) % FOLDS == 0, F.lit(False))


def rated(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, held_out, score (0 to 1), predicted and `passages` (score, first word, word after the last) of every row."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(2):
                words = known.scores[word_hashes(text.as_py())]
                found = best_passages(words)
                scores.append(CHANCE / (CHANCE + chance([p[0] for p in found], len(words), known)))
                passages.append([{"score": s, "first": a, "stop": b} for s, a, b in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(scores, pa.float64()), pa.array(passages, PASSAGES)], names=names)

    names = ["key", "held_out", "score", "passages"]
    rows = df.select(F.col(f"`{key}`").alias("key"), held_out(key).alias("held_out"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(rate, f"key {kind}, held_out boolean, score double, "
                                  "passages array<struct<score:double,first:int,stop:int>>")
    return found.select(F.col("key").alias(key), "held_out", "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


PASSAGES = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int32()), ("stop", pa.int32())]))
