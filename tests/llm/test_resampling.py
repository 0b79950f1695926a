"""Importance resampling against a plain statement of it, over rows made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from signalyard.llm import byte_words, importance_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
TARGET = [("a", "What is the boiling point of water at sea level?"), ("b", None), ("c", "")]


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target, percent):
    def counted(texts):
        return Counter(zlib.crc32(f.encode()) % 10000 for text in texts for f in features(text))

    s, t = counted(text for _, text in rows), counted(text for _, text in target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in range(10000)]
    out = []
    for key, text in rows:
        found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in found)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([key, len(found), weight, score, None, len(WORD.findall((text or "").translate(LOWER)))])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted([tuple(r[:5]) for r in out], key=repr)


def test_draws_match_plain_statement(spark):
    long_text = " ".join(f"water{i % 7} level, Sea-{i}" for i in range(3000))
    rows = [(i, f"The boiling point {i} of WATER: " + "é ß word " * (i % 9) + "at sea level " * (i % 5)) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "one"), (503, "one two"), (504, "\x00\t--"), (None, long_text), (505, long_text),
             (505, long_text)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, score string").repartition(5)
    target = spark.createDataFrame(TARGET, "item_id string, text string")
    got = importance_resampling.ranked(docs, target, percent=30)
    cols = ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted([tuple(r) for r in got.select(*cols).collect()], key=repr) == expected(rows, TARGET, 30)
    drawn = importance_resampling.drawn_documents(docs.where("doc_id < 200"), target, percent=30)
    assert drawn.count() == importance_resampling.ranked(
        docs.where("doc_id < 200"), target, percent=30).where("rank IS NOT NULL").count() > 0
    assert drawn.columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance_resampling.ranked(docs, docs).count() == 0


def test_pieces_of_a_text_give_its_words():
    text = "One, two-three  FOUR Ünder 5five " * 50
    words = [w.encode() for w in WORD.findall(text.translate(LOWER))]
    for size in (1, 7, 64, 10_000):
        assert [w for part in byte_words.words_in_pieces(text, size) for w in part] == words


def test_features_do_not_depend_on_the_pieces(monkeypatch):
    text = "a b c d e " * 40
    whole = Counter(b for part in importance_resampling.buckets(text) for b in part)
    pieces = byte_words.words_in_pieces
    for size in (1, 3, 11):
        monkeypatch.setattr(importance_resampling, "words_in_pieces", lambda t, size=size: pieces(t, size))
        assert Counter(b for part in importance_resampling.buckets(text) for b in part) == whole
