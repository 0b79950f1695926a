"""Client-sent capture times: strict ISO forms only, zoned values kept as instants.

Accepted, after trimming surrounding white space:

    YYYY-MM-DD
    YYYY-MM-DD(T| )HH:MM
    YYYY-MM-DD(T| )HH:MM:SS
    YYYY-MM-DD(T| )HH:MM:SS.f      (1 to 6 fraction digits)

each time form optionally followed by 'Z' or '+HH:MM' / '-HH:MM'.  A value
with an offset is an instant; a naive value is read in the caller's zone.
Impossible calendar values (month 13, hour 25, 31 April) and everything else
(epoch digits, month names, blanks) are unparseable and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def strict_text(c: str | Column) -> Column:
    """A time text without surrounding white space, or null when it has none of the forms."""
    text = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\x0b\f\r"))
    return F.when(text.rlike(ISO_TIME_PATTERN), text)


def is_zoned(text: Column) -> Column:
    """Whether a strict text ends with 'Z' or an offset."""
    return (F.length(text) > 10) & (text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"))


def instant(text: Column, zone: str) -> Column:
    """The instant of a strict text; null for impossible values."""
    rest = F.substring(text, 17, 99)
    clock = F.when(F.length(text) == 10, F.lit(" 00:00:00")).otherwise(
        F.concat(F.substring(text, 11, 6), F.when(rest.startswith(":"), F.lit("")).otherwise(F.lit(":00")), rest))
    return F.concat(F.substring(text, 1, 10), clock, F.when(is_zoned(text), F.lit("")).otherwise(F.lit(zone))).try_cast("timestamp")


def _timed(ts: Column, text: Column) -> Column:
    return F.struct(ts.alias("ts"), F.when(ts.isNotNull(), is_zoned(text)).alias("zoned"))


def parse_client_time(c: str | Column, zone: str = "UTC") -> Column:
    """Struct (ts TIMESTAMP, zoned BOOLEAN); both null when the text does not parse.

    For hot paths prefer `with_client_time`, which matches each row once.
    """
    text = strict_text(c)
    return _timed(instant(text, zone), text)


def with_client_time(df, source: str, name: str, zone: str = "UTC", filtered: bool = False):
    """Add column `name` = parse_client_time(source) with the parsing done once per row.

    The text is checked in a projection of its own.  A filter on the time would
    still be moved below it, with a copy of the work for each use: pass
    `filtered` if one may follow, and the time is made by a generator of one
    row, which no filter on it passes.
    """
    text, ts = F.col(f"_{name}_text"), F.col(f"_{name}_ts")
    time = instant(text, zone)
    staged = df.withColumn(f"_{name}_text", strict_text(source)).withColumn(
        f"_{name}_ts", F.explode(F.array(time)) if filtered else time)
    return staged.withColumn(name, _timed(ts, text)).drop(f"_{name}_text", f"_{name}_ts")


def parse_stored_time(c: str | Column) -> Column:
    """A time text stored in a log entry (naive values are UTC)."""
    return parse_client_time(c, "UTC")["ts"]


def log_time(c: str | Column) -> Column:
    """Log header time 'YYYY-MM-DD HH:MM:SS,mmm' read as UTC; null when unreadable."""
    text = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
