"""Text forms of typed values, as stored in log entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: str | Column, dtype: T.DataType) -> Column:
    """A value as entry text.

    Integers in decimal, doubles as their shortest round-trip decimal with at
    least one fraction digit ('40.3', '2.0'), timestamps in UTC as
    'YYYY-MM-DD HH:MM:SS[.ffffff]' with trailing fraction zeros removed, strings
    unchanged.  Doubles keep an exponent only beyond 20 digits before the point.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return col
    text = col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        digits = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
        plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
        return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return text
