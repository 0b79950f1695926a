"""Log entry ids: '<epoch ms>-<sequence>', ordered by the two numbers, never as text.

Text order puts '5-10' before '5-9', so every comparison here goes through the
numeric pair.  Comparisons are written as `ms > m OR (ms = m AND seq > s)`
rather than struct comparisons so that they can reach a Parquet scan as
pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_ms(c: str | Column) -> Column:
    """Milliseconds part of an id; null for text that is not an id."""
    text = _col(c)
    return F.when(text.rlike(r"^\d+-\d+$"), F.substring_index(text, "-", 1).try_cast("bigint"))


def id_seq(c: str | Column) -> Column:
    """Sequence part of an id; null for text that is not an id."""
    text = _col(c)
    return F.when(text.rlike(r"^\d+-\d+$"), F.substring_index(text, "-", -1).try_cast("bigint"))


def entry_id(ms: str | Column, seq: str | Column) -> Column:
    """The canonical text form of an id from its two numbers."""
    return F.concat(_col(ms).cast("string"), F.lit("-"), _col(seq).cast("string"))


def parse_id(text: str | None) -> tuple[int, int] | None:
    """A driver-side parameter ('5-010') as its numeric pair (5, 10)."""
    if text is None:
        return None
    ms, _, seq = str(text).strip().partition("-")
    return int(ms), int(seq or 0)


def id_after(ms: str | Column, seq: str | Column, bound: tuple[int, int] | None) -> Column:
    """(ms, seq) strictly greater than the bound; everything when the bound is absent."""
    if bound is None:
        return F.lit(True)
    m, s = bound
    return (_col(ms) > F.lit(m)) | ((_col(ms) == F.lit(m)) & (_col(seq) > F.lit(s)))


def id_at_or_after(ms: str | Column, seq: str | Column, bound: tuple[int, int] | None) -> Column:
    """(ms, seq) greater than or equal to the bound; everything when the bound is absent."""
    if bound is None:
        return F.lit(True)
    m, s = bound
    return (_col(ms) > F.lit(m)) | ((_col(ms) == F.lit(m)) & (_col(seq) >= F.lit(s)))


def id_at_or_before(ms: str | Column, seq: str | Column, bound: tuple[int, int] | None) -> Column:
    """(ms, seq) less than or equal to the bound; everything when the bound is absent."""
    if bound is None:
        return F.lit(True)
    m, s = bound
    return (_col(ms) < F.lit(m)) | ((_col(ms) == F.lit(m)) & (_col(seq) <= F.lit(s)))
