"""The collector's rotated text logs as numbered, multi-line entries.

Each file is read whole (one row per file, so files are processed in
parallel), decoded as UTF-8 with U+FFFD for invalid bytes and split into
numbered lines.  A header line starts an entry; following lines continue its
message.  Entries are numbered from 0 per file, and are put together within the
file's row, so no line is exchanged between tasks.

Default mode: a header starts with 'YYYY-MM-DD HH:MM:SS[,mmm]' and at least one
more token, one trailing '\\r' per line is removed, the empty piece after a
final newline is dropped, and a leading logger name is removed once.

Lenient mode reproduces the collector's own reader: only the last 1 MiB is
read (dropping the first, partial line when the file is longer), any line with
three or more tokens is a header, and the logger name is stripped from the
message as a set of characters.
"""

from __future__ import annotations

import ast
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.functions.times import log_time

# the record parser runs in Python workers; ship this module's code with the task
# so executors need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGGER_NAME = "collector"
TAIL_BYTES = 1_048_576  # lenient mode reads this many trailing bytes
LEVELS = ["INFO", "ERROR", "DEBUG", "WARNING"]  # bare level tokens recognised in a header
HEADER_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(,\d{3})?\s+\S"
TOKENS = r"(?s)^(\S+)\s+(\S+)(?:\s+(\S+))?(?:\s+(.*))?\z"
FROM_THIRD = r"(?s)^\S+\s+\S+\s+(.*)\z"


def _lines(lenient: bool) -> F.Column:
    """A file's lines as an array."""
    content = F.col("content")
    if lenient:
        longer = F.col("length") > F.lit(TAIL_BYTES)
        tail = F.when(longer, F.substring(content, -TAIL_BYTES, TAIL_BYTES)).otherwise(content)
        text = F.make_valid_utf8(tail.cast("string"))
        pieces = F.split(text, "\n")
        return F.when(longer, F.slice(pieces, 2, F.size(pieces))).otherwise(pieces)
    text = F.make_valid_utf8(content.cast("string"))
    # the empty piece after a final newline is not a line, and each line may end in one \r
    lines = F.split(F.regexp_replace(F.regexp_replace(text, r"\n\z", ""), r"\r(?=\n|\z)", ""), "\n")
    return F.when(F.length(content) > 0, lines).otherwise(F.array().cast("array<string>"))


def file_lines(files: DataFrame, lenient: bool = False) -> DataFrame:
    """(path, modified_at, line_no, line) for every line of every file."""
    return files.select("path", "modified_at", F.posexplode(_lines(lenient)).alias("line_no", "line"))


def parse_header(stripped: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """timestamp, level and message of a stripped header line."""
    first, second = F.regexp_extract(stripped, TOKENS, 1), F.regexp_extract(stripped, TOKENS, 2)
    third, rest = F.regexp_extract(stripped, TOKENS, 3), F.regexp_extract(stripped, TOKENS, 4)
    bracketed = F.regexp_extract(third, r"^\[(.*)\]:$", 1)
    is_bracket = third.rlike(r"^\[.*\]:$")
    level = F.when(is_bracket, bracketed).when(third.isin(*LEVELS), third)
    message = F.when(level.isNotNull(), rest).otherwise(F.regexp_extract(stripped, FROM_THIRD, 1))
    return F.concat_ws(" ", first, second), level, message


def _entries(lines: F.Column, is_header: Callable[[F.Column], F.Column]) -> F.Column:
    """A file's entries: their number, first line, and the lines that follow it (null if none)."""
    def entry(all_lines: F.Column, starts: F.Column, k: F.Column) -> F.Column:
        first = F.get(starts, k)
        after = F.coalesce(F.get(starts, k + 1), F.size(all_lines)) - first - 1
        rest = F.when(after > 0, F.array_join(F.slice(all_lines, first + 2, after), "\n"))
        return F.struct(k.alias("entry_no"), F.get(all_lines, first).alias("first"), rest.alias("rest"))

    # one-element arrays hold what is used for every entry, so it is worked out once a file
    def stitched(all_lines: F.Column) -> F.Column:
        places = F.filter(F.transform(all_lines, lambda line, i: F.when(is_header(line), i)), lambda i: i.isNotNull())
        return F.transform(F.array(places), lambda starts: F.transform(starts, lambda _, k: entry(all_lines, starts, k)))[0]

    return F.transform(F.array(lines), stitched)[0]


def log_entries(files: DataFrame, lenient: bool = False, logger_name: str = LOGGER_NAME) -> DataFrame:
    """Entries of every file; a missing or empty file gives none."""
    def is_header(line: F.Column) -> F.Column:
        if not lenient:
            return line.rlike(HEADER_PATTERN)
        return line.rlike(r"\S\s+\S+\s+\S")

    entries = files.select("path", "modified_at", F.inline(_entries(_lines(lenient), is_header)))
    stripped = F.regexp_replace("first", r"^\s+|\s+$", "")
    ts, level, message = parse_header(stripped)
    if lenient:
        chars = "".join(sorted(set(logger_name + " ")))
        message = F.ltrim(message, F.lit(chars))
    else:
        message = F.regexp_replace(message, r"^\Q" + logger_name + r"\E\s+", "")
    return entries.select(
        "path", F.col("entry_no").cast("bigint").alias("entry_no"), ts.alias("timestamp"), level.alias("level"),
        F.concat(message, F.coalesce(F.concat(F.lit("\n"), "rest"), F.lit(""))).alias("message"), "modified_at",
    )


def count_entries(entries: DataFrame, level: str | None = None) -> DataFrame:
    rows = entries if level is None else entries.where(F.col("level") == F.lit(level))
    return rows.agg(F.count(F.lit(1)).alias("entries")).select(
        F.lit(level).cast("string").alias("level"), "entries"
    )


def page(entries: DataFrame, level: str | None = None, start: int = 0, page_length: int = 20) -> DataFrame:
    """Newest-first page: file modified_at desc, path desc, entry_no desc; rows start+1..start+page_length."""
    rows = entries if level is None else entries.where(F.col("level") == F.lit(level))
    order = [F.desc("modified_at"), F.desc("path"), F.desc("entry_no")]
    cut = rows.orderBy(*order).offset(start).limit(page_length)
    numbered = cut.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint"))
    return numbered.select(
        "rank", "path", "entry_no", "timestamp", "level", "message", log_time("timestamp").alias("creation")
    )


def lookup(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Entries by (path, entry_no); an unknown id gives a row with an empty message."""
    wanted = ids.select("path", F.col("entry_no").cast("bigint")).dropDuplicates()
    joined = wanted.join(entries.drop("modified_at"), ["path", "entry_no"], "left")
    created = log_time("timestamp")
    return joined.select(
        "path", "entry_no", "timestamp", "level",
        F.coalesce("message", F.lit("")).alias("message"),
        created.alias("creation"), created.alias("modified"),
    )


def level_daily(entries: DataFrame) -> DataFrame:
    day = F.to_date(F.try_to_timestamp(F.substring("timestamp", 1, 10), F.lit("yyyy-MM-dd")))
    return entries.groupBy(day.alias("day"), "level").agg(F.count(F.lit(1)).alias("entries"))


REJECT_RECORD = T.StructType(
    [T.StructField("found", T.BooleanType())]
    + [T.StructField(n, T.StringType()) for n in ["request_ip", "event_name", "site", "app", "user", "error"]]
)


def _literal_record(text: str):
    """A rejected-event record written as a Python dict literal, or None."""
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    if not isinstance(value, dict) or not {"request_ip", "event", "error"} <= value.keys():
        return None
    event = value["event"]
    if not isinstance(event, dict):
        return None

    def text_of(v):
        return None if v is None else str(v)

    return {
        "found": True,
        "request_ip": text_of(value["request_ip"]),
        "event_name": text_of(event.get("event_name")),
        "site": text_of(event.get("site")),
        "app": text_of(event.get("app")),
        "user": text_of(event.get("user")),
        "error": text_of(value["error"]),
    }


@F.pandas_udf(REJECT_RECORD)
def _parse_records(messages: pd.Series) -> pd.DataFrame:
    rows = [_literal_record(m) if isinstance(m, str) else None for m in messages]
    frame = pd.DataFrame([r or {"found": False} for r in rows], columns=[f.name for f in REJECT_RECORD.fields])
    frame["found"] = frame["found"].astype(bool)
    return frame


def reject_records(entries: DataFrame) -> DataFrame:
    """Rejected-event records recovered from ERROR entries holding a dict literal.

    Only ERROR messages that look like a dict literal reach the (Arrow-batched)
    literal parser; everything else is filtered in the JVM first.
    """
    candidates = entries.where((F.col("level") == "ERROR") & F.col("message").rlike(r"^\s*\{[\s\S]*\}\s*$"))
    parsed = candidates.select("path", "entry_no", _parse_records("message").alias("r"))
    return parsed.where(F.col("r.found")).select(
        "path", "entry_no", "r.request_ip", "r.event_name", "r.site", "r.app", "r.user", "r.error"
    )
