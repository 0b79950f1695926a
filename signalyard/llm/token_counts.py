"""Token counts: greedy longest-match word-piece lengths from a linear automaton.

The vocabulary becomes a trie.  Each node has a failure link and the number of
pieces that are complete once the link is followed, so a word is read one
character at a time, never backwards, and its pieces are counted, not built.

Texts are split at white space; each word is matched with a leading space, as
the vocabulary spells word starts.  A character in no piece counts as its
UTF-8 bytes.  Defined results: a null or blank text has zero words and tokens;
repeated rows count alike; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.vocabulary import Vocabulary

REMEMBERED_WORDS = 300_000  # the first words seen, and so the frequent ones, are kept per worker process


class Automaton(dict):
    """Word -> number of pieces, worked out on first use."""

    def __init__(self, pieces: tuple[str, ...]):
        super().__init__()
        cost = dict.fromkeys(pieces, 1)
        for char in {c for piece in pieces for c in piece}:
            cost.setdefault(char, len(char.encode()))
        self.next: list[dict[str, int]] = [{}]
        complete = [0]  # pieces (or bytes) that a node's own text counts as; 0: it is not a piece
        for piece, n in cost.items():
            node = 0
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    complete.append(0)
            complete[node] = n
        self.fail, self.popped = [0] * len(self.next), complete[:]
        level = [(0, char, node) for char, node in self.next[0].items()]
        while level:
            for parent, char, node in level:
                if not complete[node]:
                    popped, back = self.popped[parent], self.fail[parent]
                    while char not in self.next[back]:
                        popped, back = popped + self.popped[back], self.fail[back]
                    self.popped[node], self.fail[node] = popped, self.next[back][char]
            level = [(node, char, child) for _, _, node in level for char, child in self.next[node].items()]

    def __missing__(self, word: str) -> int:
        total, node = 0, 0
        for char in " " + word:
            while char not in self.next[node] and node:
                total, node = total + self.popped[node], self.fail[node]
            if char in self.next[node]:
                node = self.next[node][char]
            else:
                total += len(char.encode())
        while node:
            total, node = total + self.popped[node], self.fail[node]
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = total
        return total


@lru_cache(maxsize=2)
def automaton(pieces: tuple[str, ...]) -> Automaton:
    return Automaton(pieces)


def count_tokens(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, n_words and n_tokens (both long) of every row."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = automaton(shared.value)
        for batch in batches:
            words, tokens = [], []
            for value in batch.column(1):
                found = (value.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(lengths.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=["key", "n_words", "n_tokens"])

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("key", key)
