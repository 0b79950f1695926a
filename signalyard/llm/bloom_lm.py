"""Language-model scoring with n-gram counts held in a log-frequency Bloom filter.

Words and word pairs are counted over all training texts.  The model is a
Bloom filter: an n-gram whose count has level q (the bits of
the count) is entered q times, as (n-gram, 1) to (n-gram, q), and read back by
probing until an entry is missing.  A pair's probability mixes its count with
that of its second word alone.

The filter has room for every level of every n-gram counted, so it grows with
the corpus.  Up to `BROADCAST_BLOCKS` it is broadcast.  A larger one stays in its
blocks: the different n-grams of the texts are sent to the blocks they lie in,
and their counts are joined back, with the same scores.  `base_score` needs no
filter: it takes exact counts, from a bounded table of the most frequent words
and, for all others, from a join.

Words are runs of characters other than ASCII white space, in lower case
(A-Z), known by a 64-bit hash; each text ends with one end token.

Defined results: a null text is an empty one (its end token alone); rows with
a null key are scored but not learnt from; repeated rows score alike; an empty
table gives an empty table; with no training texts every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import staged

FOLDS = 10
FREQUENT_WORDS = 1 << 17
BLOCK_BITS = 1 << 20
BROADCAST_BLOCKS = 1024  # 128 MB
PROBES = 4
BITS_PER_ENTRY = 8
BATCH_BYTES = 1 << 20
COUNT_BYTES = 4 << 20  # larger pieces repeat more n-grams, so fewer rows leave a task
PAIR_SHARE = 0.3  # weight of the pair's estimate against that of the word alone
END = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def pieces(batches: Iterator[pa.RecordBatch], text: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about `size` bytes of text, or one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            room = size + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, room, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a batch of texts, one after the other with end tokens, and the place after each text's last."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    spelled = coded.dictionary.to_pandas().to_numpy(dtype=object)
    hashes = pd.util.hash_array(spelled, categorize=False) if len(spelled) else np.empty(0, np.uint64)
    flat = hashes[coded.indices.to_numpy()] if len(coded) else hashes
    real = np.array(spelled != "", dtype=bool)[coded.indices.to_numpy()] if len(coded) else np.empty(0, bool)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[real]
    sizes = np.bincount(rows, minlength=len(texts)) + 1
    stops = np.cumsum(sizes)
    out = np.full(int(stops[-1]) if len(stops) else 0, END)
    keep = np.ones(len(out), bool)
    keep[stops - 1] = False
    out[keep] = flat[real]
    return out, stops


def pairs(words: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; a text's first word follows an end."""
    before = np.concatenate([[END], words[:-1]]) if len(words) else words
    return mix(before * np.uint64(3) + mix(words))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 0, COUNT_BYTES):
        words, stops = tokens(batch.column(0))
        for size, found in ((1, words), (2, pairs(words, stops))):
            grams, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(grams), size, np.int8)), pa.array(grams.view(np.int64)), pa.array(n)],
                names=["size", "gram", "n"])


def _block(grams: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each n-gram in a filter of so many."""
    return ((mix(grams) >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)


def _spread(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each n-gram's entry at one level."""
    spread = mix(grams + np.full(1, level, np.uint64) * END)
    return spread, spread * ODD >> np.uint64(40)


def _bit(spread: np.ndarray, turned: np.ndarray, i: int) -> np.ndarray:
    """The i-th bit of each entry, within its block."""
    # the block's size is a power of two, so a mask does what a slow division would
    return ((spread >> np.uint64(11 * i)) ^ turned) & np.uint64(BLOCK_BITS - 1)


def _fill(table: pa.Table) -> pa.Table:
    """One block of the filter from its n-grams' levels."""
    grams, levels = table.column("gram").to_numpy().view(np.uint64), table.column("level").to_numpy()
    block = np.zeros(BLOCK_BITS // 8, np.uint8)
    for level in range(1, int(levels.max()) + 1):
        entries = _spread(grams[levels >= level], level)
        for i in range(PROBES):
            bit = _bit(*entries, i)
            np.bitwise_or.at(block, bit >> np.uint64(3), (1 << (bit & np.uint64(7))).astype(np.uint8))
    return pa.table({"block": table.column("block")[:1], "bits": pa.array([block.tobytes()], pa.binary())})


class Filter:
    """Some blocks of the filter, or all."""

    def __init__(self, blocks: dict[int, bytes], n_blocks: int):
        self.bits = np.zeros((n_blocks, BLOCK_BITS // 8), np.uint8)
        for i, data in blocks.items():
            self.bits[i] = np.frombuffer(data, np.uint8)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Approximate counts: the middle of the highest level whose entries are all there."""
        level, left = np.zeros(len(grams)), np.arange(len(grams))
        bits, starts = self.bits.reshape(-1), _block(grams, len(self.bits)) * (BLOCK_BITS // 8)

        def has(entries: tuple[np.ndarray, np.ndarray], i: int) -> np.ndarray:
            bit = _bit(*entries, i)
            return (bits[starts + (bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for q in range(1, 64):
            entries = _spread(grams, q)
            there = has(entries, 0)  # most missing entries show at their first bit
            grams, left, starts, *entries = (x[there] for x in (grams, left, starts, *entries))
            there = np.ones(len(left), bool)
            for i in range(1, PROBES):
                there &= has(entries, i)
            grams, left, starts = grams[there], left[there], starts[there]
            if not len(left):
                break
            level[left] = q
        return np.where(level > 0, 1.5 * 2.0 ** (level - 1) - 0.5, 0.0)


def _placed(grams: DataFrame, n_blocks: int) -> DataFrame:
    """The rows (gram, level) with the block that each lies in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch.column(0).to_numpy().view(np.uint64), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), *batch.columns],
                                             names=["block", "gram", "level"])

    return grams.select("gram", "level").mapInArrow(place, "block int, gram bigint, level int")


def _level(n):
    return F.floor(F.log2(n) + 1e-9).cast("int") + 1


def train(texts: DataFrame) -> tuple[DataFrame, DataFrame, int, int, int]:
    """Exact word counts (gram, n), the filter's blocks, their number, and the number of training tokens and distinct ones."""
    counts = staged(texts.mapInArrow(_count, "size tinyint, gram bigint, n bigint").groupBy("size", "gram").agg(
        F.sum("n").alias("n")), "gram-counts")
    words = counts.where("size = 1").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    entries = counts.agg(F.coalesce(F.sum(_level(F.col("n"))), F.lit(0))).first()[0]
    n_blocks = max(1, -(-entries * BITS_PER_ENTRY // BLOCK_BITS))
    placed = _placed(counts.withColumn("level", _level(F.col("n"))), n_blocks)
    return words, placed.groupBy("block").applyInArrow(_fill, "block int, bits binary"), n_blocks, total, distinct


def _look_up(probes: pa.Table, block: pa.Table) -> pa.Table:
    """Counts of the n-grams that lie in one block."""
    grams = probes.column("gram")
    bits = {0: block.column("bits")[0].as_py()} if block.num_rows else {}
    return pa.table({"gram": grams, "n": pa.array(Filter(bits, 1).counts(grams.to_numpy().view(np.uint64)))})


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different word pairs, and how often it has them."""
    for batch in pieces(batches, 1):
        words, stops = tokens(batch.column(1))
        rows = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
        found = pd.DataFrame({"row": rows, "before": np.concatenate([[END], words[:-1]]), "word": words,
                              "pair": pairs(words, stops)}).value_counts(sort=False).reset_index()
        grams = [pa.array(found[c].to_numpy().view(np.int64)) for c in ("before", "word", "pair")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch.column(0).to_numpy()[found["row"].to_numpy()]), *grams, pa.array(found["count"].to_numpy())],
            names=["id", "before", "word", "pair", "times"])


def _scores_by_block(texts: DataFrame, blocks: DataFrame, n_blocks: int, below: float) -> DataFrame:
    """(id, pair_score) of texts (id, text), with the filter left in its blocks."""
    uses = staged(texts.mapInArrow(_uses, "id bigint, before bigint, word bigint, pair bigint, times bigint"), "pairs")
    steps = uses.select("before", "word", "pair").distinct()
    probes = steps.select(F.explode(F.array("before", "word", "pair")).alias("gram")).distinct()
    counts = staged(_placed(probes.withColumn("level", F.lit(0)), n_blocks).groupBy("block").cogroup(
        blocks.groupBy("block")).applyInArrow(_look_up, "gram bigint, n double"), "probed")
    for gram in ("before", "word", "pair"):
        steps = steps.join(counts.toDF(gram, f"n_{gram}"), gram)
    pair = F.least("n_pair", "n_word", "n_before")
    share = F.when(F.col("n_before") > 0, PAIR_SHARE).otherwise(0.0)
    likely = F.log10(share * pair / F.greatest("n_before", F.lit(1.0)) + (1 - share) * (F.col("n_word") + 0.1) / below)
    return uses.join(steps.select("before", "word", likely.alias("likely")), ["before", "word"]).groupBy("id").agg(
        F.sum(F.col("times") * F.col("likely")).alias("pair_score"))


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words' hashes and counts, sorted by hash: at most `FREQUENT_WORDS`."""
    top = words.orderBy(F.desc("n"), "gram").limit(FREQUENT_WORDS).toArrow()
    grams, n = top.column("gram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order]


def _rate_tokens(found: np.ndarray, stops: np.ndarray, below: float, grams: Filter | None, known: np.ndarray,
                 known_base: np.ndarray, known_counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: whether it is in the table of frequent words, its part of the base score if so, and its part of the score.

    Frequent words bring their figures along, and every other n-gram is looked up once however often it occurs.
    """
    different, places = np.unique(found, return_inverse=True)
    at = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
    hit = known[at] == different if len(known) else np.zeros(len(different), bool)
    base, likely = np.zeros(len(different)), np.zeros(len(found))
    base[hit] = known_base[at[hit]]
    if grams is not None:
        single = np.empty(len(different))
        single[hit], single[~hit] = known_counts[at[hit]], grams.counts(different[~hit])
        single = single[places]
        before = np.concatenate([grams.counts(np.array([END])), single[:-1]])
        steps, at_step = np.unique(pairs(found, stops), return_inverse=True)
        pair = np.minimum(grams.counts(steps)[at_step], np.minimum(single, before))
        share = np.where(before > 0, PAIR_SHARE, 0.0)
        likely = np.log10(share * pair / np.maximum(before, 1.0) + (1 - share) * (single + 0.1) / below)
    return hit[places], base[places], likely


def score(df: DataFrame, key: str = "doc_id", text: str = "text",
          broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """`key`, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    Rows whose key's CRC-32 is a multiple of `FOLDS` are held out of training.
    """
    sc = df.sparkSession.sparkContext
    held_out = F.crc32(F.encode(F.col(f"`{key}`").cast("string"), "UTF-8")) % FOLDS == 0
    body = F.col(f"`{text}`").alias("text")
    words, blocks, n_blocks, total, distinct = train(df.where(~held_out).select(body))
    whole = n_blocks <= broadcast_blocks
    grams = Filter({r.block: bytes(r.bits) for r in blocks.collect()}, n_blocks) if whole else None
    below = total + 0.1 * (distinct + 1)
    frequent, n = _frequent(words)
    model = sc.broadcast((grams, frequent, np.log10((n + 0.1) / below), grams.counts(frequent) if whole else None))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words that isn't in the table of frequent ones."""
        for batch in pieces(batches, 3):
            found, stops = tokens(batch.column(3))
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
            rows = np.repeat(np.arange(len(stops)), stops - starts)
            hit, base, likely = _rate_tokens(found, stops, below, *model.value)
            ids = batch.column(0).to_numpy()
            sums = [pa.array(np.add.reduceat(x, starts)) for x in (hit.astype(np.int64), base, likely)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.nulls(len(ids), pa.int64()), pa.array(stops - starts), *sums], names=names)
            rest = pd.DataFrame({"row": rows[~hit], "gram": found[~hit]}).value_counts(sort=False).reset_index()
            n = rest["count"].to_numpy()
            empty = [pa.nulls(len(n), t) for t in (batch.column(1).type, pa.bool_(), pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rest["row"].to_numpy()]), *empty[:2], pa.array(rest["gram"].to_numpy().view(np.int64)), pa.array(n),
                 empty[2], empty[3], empty[3]], names=names)

    names = ["id", "key", "held_out", "gram", "n_tokens", "n_known", "base", "score"]
    rows = df.select(F.monotonically_increasing_id().alias("id"), F.col(f"`{key}`").alias("key"),
                     F.coalesce(held_out, F.lit(False)).alias("held_out"), body)
    kind = rows.schema["key"].dataType.simpleString()
    if not whole:  # read twice, so the ids are stored
        rows = staged(rows, "numbered")
    rated = staged(rows.mapInArrow(rate, f"id bigint, key {kind}, held_out boolean, gram bigint, n_tokens bigint, "
                                         "n_known bigint, base double, score double"), "rated")
    rare = rated.where("gram is not null").select("id", "gram", F.col("n_tokens").alias("times")).join(
        words, "gram", "left").groupBy("id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / below)).alias("more_base"))
    scored = rated.where("gram is null").join(rare, "id", "left")
    if not whole:
        scored = scored.join(_scores_by_block(rows.select("id", "text"), blocks, n_blocks, below), "id").withColumn(
            "score", F.col("pair_score"))
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")
