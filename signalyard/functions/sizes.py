"""Payload sizes: UTF-8 bytes of an entry's keys and values, and readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_bytes(data: str | Column) -> Column:
    """UTF-8 bytes of every key and value of a map<string,string> entry (null values add 0)."""
    m = F.col(data) if isinstance(data, str) else data
    # joined texts are measured at once; nulls are left out of them
    return sum(F.octet_length(F.array_join(part, "")).cast("bigint") for part in (F.map_keys(m), F.map_values(m)))


def size_label(c: str | Column) -> Column:
    """'N/A' for null, '<n> B' below 1 KiB, else KB, MB or GB (GB at most) to two decimals.

    The quotient is a dyadic fraction, exact in a double, so rounding half-even
    with bround gives the decimal result (1152 bytes is '1.12 KB').
    """
    size = F.col(c) if isinstance(c, str) else c
    kib, mib, gib = 1024, 1024**2, 1024**3

    def two_places(divisor: int) -> Column:
        return F.format_string("%.2f", F.bround(size.cast("double") / F.lit(float(divisor)), 2))

    return (
        F.when(size.isNull(), F.lit("N/A"))
        .when(size < kib, F.concat(size.cast("string"), F.lit(" B")))
        .when(size < mib, F.concat(two_places(kib), F.lit(" KB")))
        .when(size < gib, F.concat(two_places(mib), F.lit(" MB")))
        .otherwise(F.concat(two_places(gib), F.lit(" GB")))
    )
