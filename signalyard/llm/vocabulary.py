"""Word-piece vocabularies read from SentencePiece model files.

A vocabulary is a few hundred kilobytes whatever the corpus, so it is read
once where the job starts and sent along with the tasks.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a plain space for the space mark; `byte_ids` are the fallback pieces of single bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    ids: tuple[int, ...]
    byte_ids: tuple[int, ...]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file with byte fallback.

    Unigram models hold log probabilities.  Byte-pair models hold merge ranks
    instead (0, -1, -2 ...); those become log probabilities by Zipf's law.
    Pieces with a space after their first character (runs of spaces) are left
    out, so every space starts a piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or default_path())
    size = model.get_piece_size()
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary has no piece for every byte, so it cannot hold every text")
    found = []
    for i in range(size):
        if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        piece = model.id_to_piece(i).replace(SPACE_MARK, " ")
        if " " not in piece[1:]:
            found.append((piece, model.get_score(i), i))
    scores = [score for _, score, _ in found]
    if all(score == int(score) for score in scores):
        total = sum(1 / (2 - score) for score in scores)
        scores = [-math.log((2 - score) * total) for score in scores]
    return Vocabulary(tuple(p for p, _, _ in found), tuple(scores), tuple(i for _, _, i in found), tuple(byte_ids))
