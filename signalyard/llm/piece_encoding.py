"""SentencePiece encoding and decoding: best-scoring pieces by a max-plus scan.

A text's pieces are those of the highest total score.  For a giant document
that search is split: the text is cut into chunks, and each chunk gives a
matrix of the best scores from "a piece from before ends i characters into the
chunk" to "a piece reaches j characters into the next one".  The matrices of
a document combine associatively (max-plus product), which fixes where pieces
cross the cuts; each chunk then finds its own pieces without the others.  The
score reached does not depend on the chunk size.

No piece holds a space after its first character, so a chunk with spaces is
searched only once between its first and last one, and words seen before are
remembered.

Defined results: a null text has null ids and decodes to null; an empty text
has no ids; characters outside the vocabulary become byte pieces, so decoding
gives back every text exactly; repeated rows (equal keys too) are encoded each
on their own; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from signalyard.llm.bloom_lm import pieces
from signalyard.llm.staging import staged
from signalyard.llm.vocabulary import Vocabulary

CHUNK_CHARS = 65_536
REMEMBERED_WORDS = 150_000
ROWS_AT_ONCE = 256
NEVER = float("-inf")


class Encoder(dict):
    """Best pieces under a vocabulary's scores; as a dict, word -> (score, ids)."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.known = {p: (s, i) for p, s, i in zip(vocabulary.pieces, vocabulary.scores, vocabulary.ids, strict=True)}
        self.starts = {p[:n]: self.known.get(p[:n]) for p in vocabulary.pieces for n in range(1, len(p) + 1)}
        self.width = max(map(len, vocabulary.pieces))
        self.byte_ids = vocabulary.byte_ids
        self.unknown = min(vocabulary.scores) - 10.0
        chars = {c for p in vocabulary.pieces for c in p}
        self.spelled = {p for p in self.known if len(p) == 1}
        self.matcher = ahocorasick.Automaton()
        for piece, (score, i) in self.known.items():
            self.matcher.add_word(piece, (len(piece) - 1, score, i))
        self.matcher.make_automaton()
        apart = "".join(re.escape(c) for c in "\n\t\r" if c not in chars)
        self.words = re.compile(f" [^ {apart}]*|[^ {apart}]+" + (f"|[{apart}]" if apart else "")).findall

    def search(self, text: str, start: int, stop: int) -> tuple[dict[int, float], dict[int, int]]:
        """Best scores of reaching each place from `start`, by pieces that begin before `stop`; and the steps back."""
        score, back = {start: 0.0}, {}
        starts, length = self.starts, len(text)
        for at in range(start, stop):
            so_far = score.get(at)
            if so_far is None:
                continue
            end = at + 1
            piece = starts.get(text[at:end], False)
            if not piece:
                total = so_far + self.unknown
                if total > score.get(end, NEVER):
                    score[end], back[end] = total, at
            while piece is not False:  # None: the start of a piece, but none itself
                if piece:
                    total = so_far + piece[0]
                    if total > score.get(end, NEVER):
                        score[end], back[end] = total, at
                end += 1
                if end > length:
                    break
                piece = starts.get(text[at:end], False)
        return score, back

    def path(self, text: str, start: int, stop: int, end: int) -> tuple[float, tuple[int, ...]]:
        """Score and ids of the best pieces from `start` to `end`, all beginning before `stop`."""
        score, back = self.search(text, start, stop)
        ids: list[int] = []
        at = end
        while at > start:
            begin = back[at]
            piece = self.known.get(text[begin:at])
            ids.extend([piece[1]] if piece else [self.byte_ids[b] for b in reversed(text[begin:at].encode())])
            at = begin
        return score[end], tuple(ids[::-1])

    def spell(self, word: str) -> tuple[float, tuple[int, ...]]:
        """As `path` over a whole word, each of whose characters is a piece: one pass over all pieces found in it."""
        score, back = [NEVER] * len(word), [(0, 0)] * len(word)
        score.append(0.0)  # also the place before the first character, -1
        for end, (before, value, i) in self.matcher.iter(word):
            begin = end - before - 1
            total = score[begin] + value
            if total > score[end]:
                score[end], back[end] = total, (begin, i)
        ids, at = [], len(word) - 1
        while at >= 0:
            at, i = back[at]
            ids.append(i)
        return score[len(word) - 1], tuple(ids[::-1])

    def __missing__(self, word: str) -> tuple[float, tuple[int, ...]]:
        found = self.spell(word) if self.spelled.issuperset(word) else self.path(word, 0, len(word), len(word))
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, which is given a leading space."""
        ids: list[int] = []
        if text:
            for word in self.words(" " + text):
                ids += self[word][1]
        return ids

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores [i, j] from i characters into a chunk to j characters past its `size`."""
        width = self.width

        def reach(start: int, stop: int) -> list[float]:
            score = self.search(text, start, stop)[0]
            return [score.get(stop + j, NEVER) for j in range(width)]

        first, last = text.find(" ", 0, size), text.rfind(" ", 0, size)
        if first < 0:
            return np.array([reach(i, size) if i <= size else [NEVER] * width for i in range(width)])
        head = np.array([self.search(text, i, first)[0].get(first, NEVER) if i <= first else NEVER
                         for i in range(width)])
        middle = sum(self[word][0] for word in self.words(text[first:last]))
        return head[:, None] + middle + np.array(reach(last, size))[None, :]

    def between(self, text: str, size: int, enter: int, leave: int) -> list[int]:
        """Ids of a chunk's own pieces, once the places where pieces cross its ends are known."""
        first, last = text.find(" ", enter, size), text.rfind(" ", enter, size)
        if first < 0:
            return list(self.path(text, enter, size, size + leave)[1])
        ids = list(self.path(text, enter, first, first)[1])
        for word in self.words(text[first:last]):
            ids += self[word][1]
        ids += self.path(text, last, size, size + leave)[1]
        return ids


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """Where the best path enters each chunk, and where it ends (0)."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, NEVER)]
    for matrix in matrices[:-1]:
        reached.append((reached[-1][:, None] + matrix).max(axis=0))
    places = [0]
    for scores, matrix in zip(reversed(reached), reversed(matrices), strict=True):
        places.append(int(np.argmax(scores + matrix[:, places[-1]])))
    return places[::-1]


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def _id_lists(rows: list[list[int] | None]) -> pa.Array:
    sizes = np.array([len(r) if r else 0 for r in rows], dtype=np.int64)
    flat = np.fromiter((i for r in rows if r for i in r), dtype=np.int32, count=int(sizes.sum()))
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    missing = pa.array([r is None for r in rows], pa.bool_()) if None in rows else None
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(flat), mask=missing)


def encode(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """`key` and ids (array of int) of every row."""
    width = max(map(len, vocabulary.pieces))
    if chunk_chars < width:
        raise ValueError(f"a chunk must hold the longest piece ({width} characters)")
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(shared.value)
        for batch in pieces(batches, 1):
            ids = [None if v is None else model.encode(v) for v in (v.as_py() for v in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(ids)], names=["key", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key_, value in zip(*batch.columns, strict=True):
                body = " " + value.as_py()
                for part, at in enumerate(range(0, len(body), chunk_chars)):
                    size = min(chunk_chars, len(body) - at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()], pa.int64()), pa.array([key_.as_py()], key_.type),
                         pa.array([part], pa.int32()), pa.array([size], pa.int32()),
                         pa.array([body[at:at + chunk_chars + width - 1]])],
                        names=["row", "key", "part", "size", "text"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(shared.value)
        for batch in batches:
            found = [model.transfer(t.as_py(), s.as_py()).tobytes()
                     for s, t in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())],
                                             names=["row", "part", "scores"])

    def join_up(table: pa.Table) -> pa.Table:
        """The crossings of one document: 2 KB a chunk, so at most a sixteenth of the row's text."""
        table = table.sort_by("part")
        places = crossings([np.frombuffer(s.as_py()).reshape(width, width) for s in table.column("scores")])
        return pa.table({"row": table.column("row"), "part": table.column("part"),
                         "enter": pa.array(places[:-1], pa.int32()), "leave": pa.array(places[1:], pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(shared.value)
        for batch in batches:
            sizes, texts, enter, leave = (batch.column(i).to_pylist() for i in range(3, 7))
            ids = [model.between(*x) for x in zip(texts, sizes, enter, leave, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _id_lists(ids)], names=["row", "key", "part", "ids"])

    short = rows.where(~giant).mapInArrow(whole, f"key {kind}, ids array<int>")
    numbered = rows.where(giant).select(F.monotonically_increasing_id().alias("row"), "key", "text")
    chunks = staged(numbered.mapInArrow(cut, f"row bigint, key {kind}, part int, size int, text string"), "chunks")
    scores = chunks.select("row", "part", "size", "text").mapInArrow(weigh, "row bigint, part int, scores binary")
    places = scores.groupBy("row").applyInArrow(join_up, "row bigint, part int, enter int, leave int")
    placed = chunks.join(places, ["row", "part"]).select("row", "key", "part", "size", "text", "enter", "leave")
    traced = placed.mapInArrow(trace, f"row bigint, key {kind}, part int, ids array<int>")
    parts = F.sort_array(F.collect_list(F.struct("part", "ids")))
    long = traced.groupBy("row").agg(F.first("key").alias("key"), F.flatten(parts["ids"]).alias("ids"))
    return short.unionByName(long.select("key", "ids")).withColumnRenamed("key", key)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column `text`: the text that each row's ids were made from."""
    size = max(*vocabulary.ids, *vocabulary.byte_ids) + 1
    spelled = [b""] * size
    for piece, i in zip(vocabulary.pieces, vocabulary.ids, strict=True):
        spelled[i] = piece.encode()
    for byte, i in enumerate(vocabulary.byte_ids):
        spelled[i] = bytes([byte])
    shared = df.sparkSession.sparkContext.broadcast(spelled)
    names = [*df.columns, text]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = shared.value.__getitem__
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            found = [None if v is None else b"".join(map(spell, v.tolist()))[1:].decode()
                     for v in _int_rows(batch.column(names.index(ids)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=names)

    return df.mapInArrow(join, StructType([*df.schema.fields, StructField(text, StringType())]))


def _int_rows(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    flat, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for i, present in enumerate(column.is_valid().to_pylist()):
        yield flat[starts[i]:starts[i + 1]] if present else None
