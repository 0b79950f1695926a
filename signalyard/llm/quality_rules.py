"""Quality rules: text measures and a threshold table, evaluated in one Spark projection.

Everything is a built-in expression over the row's own text, so there is no
shuffle and no Python.  Words are runs of characters other than space, tab,
line feed, vertical tab, form feed and carriage return.

Stop words are compared in lower case, and their share is judged only in texts
whose language has a list here; texts of another or an unknown language are
judged by the other rules.

Defined results: a null text counts as an empty one; a text of fewer than
`MIN_WORDS` words always fails; repeated rows are judged alike; an empty table
gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import packed

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

STOP_WORDS = (
    # English
    "the of and to in a is that for it as was with be by on not he i this are or his from at which but have an had "
    "they you were their one all we can her has there been if more when will would who so no "
    # French
    "la le de et les des en un une du est que pour dans qui sur au ce il pas plus par ne se sont avec son "
    # German
    "der die und das von zu den mit sich ist nicht ein eine als auch es dem im für auf dass wird "
    # Spanish
    "y el los las del con su para al lo como mas pero sus o"
).split()
#: Language codes, without region or script, of the lists above.
STOP_WORD_LANGUAGES = ("en", "eng", "fr", "fra", "fre", "de", "deu", "ger", "es", "spa")


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; texts under `min_words` are too short for it to mean anything."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    Rule("mean_word_length", low=2, high=25, min_words=50),
    Rule("marks_per_word", high=0.25),
    Rule("stop_word_ratio", low=0.04, min_words=60),
    Rule("repeated_line_ratio", high=0.5),
    Rule("stuttered_word_ratio", high=0.3),
)


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Words lying in a window whose text occurs twice or more.

    Windows are sorted by hash and then by their text, so equal ones become
    neighbours; their places, in order, give the number of words they cover.
    """
    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(
        h.alias("hash"), F.concat_ws(" ", F.slice(words, i + 1, WINDOW)).alias("text"), i.alias("at"))))
    places = F.transform(F.array(windows), lambda all_: F.sort_array(F.transform(
        F.filter(all_, lambda w, k: (w["text"] == F.get(all_, k - 1)["text"]).eqNullSafe(True)
                 | (w["text"] == F.get(all_, k + 1)["text"]).eqNullSafe(True)),
        lambda w: w["at"])))[0]
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(places, start, lambda acc, at: F.struct(
        (at + WINDOW).alias("end"),
        (acc["covered"] + at + WINDOW - F.greatest(at, acc["end"])).alias("covered")), lambda acc: acc["covered"])


def with_measures(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows as struct `row`, with the text measures beside it.

    `stop_word_ratio` is null where no list fits the text's language, or the table has no such column.
    """
    words = F.filter(F.split("body", SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(NOT_SPACE))
    body = packed(df, (text, "body")).withColumn("body", F.coalesce("body", F.lit("")))
    split = body.withColumn("words", words).withColumn("lines", lines)
    windows = F.transform("words", lambda w, i: F.xxhash64(
        w, *[F.get(F.col("words"), i + k) for k in range(1, WINDOW)]))
    counted = split.withColumn("n_words", F.size("words").cast("bigint")).withColumn(
        "windows", F.when(F.col("n_words") >= WINDOW, F.slice(windows, F.lit(1), F.size("words") - (WINDOW - 1)))
        .otherwise(F.array().cast("array<bigint>")))
    stutter = F.filter("words", lambda w, i: (w == F.get(F.col("words"), i - 1)).eqNullSafe(True))
    stop_words = F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))
    code = F.col(f"row.`{language}`").cast("string") if language in df.columns else F.lit(None).cast("string")
    listed = F.lower(F.regexp_extract(code, "^[A-Za-z]*", 0)).isin(*STOP_WORD_LANGUAGES)
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                      _repeated_words(F.col("words"), F.col("windows"))).otherwise(0)
    measured = counted.select(
        "row", "n_words",
        F.length(F.regexp_replace("body", SPACE + "+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace("body", r"[^!]+", "")).alias("n_shouts"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated.cast("bigint").alias("n_repeat_words"),
        F.size(stutter).alias("n_stutters"), F.when(listed, F.size(stop_words)).alias("n_stop_words"))
    per_word = F.greatest("n_words", F.lit(1))
    return measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("mean_word_length"),
        ((F.col("n_symbols") + F.col("n_shouts")) / per_word).alias("marks_per_word"),
        (F.col("n_stop_words") / per_word).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_line_ratio"),
        (F.col("n_stutters") / per_word).alias("stuttered_word_ratio"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measures; a null measure breaks no rule."""
    passed = F.lit(True)
    for rule in rules:
        value, inside = F.col(rule.measure), F.lit(True)
        if rule.low is not None:
            inside &= value >= rule.low
        if rule.high is not None:
            inside &= value <= rule.high
        passed &= (F.col("n_words") < rule.min_words) | F.coalesce(inside, F.lit(True))
    return passed


def judged(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, language: str = "lang") -> DataFrame:
    """The rows as struct `row`, their measures, `base_failed` (too short or repetitive) and `kept`."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    measured = with_measures(df, text, language).withColumn("base_failed", failed)
    return measured.withColumn("kept", ~F.col("base_failed") & verdict(rules))
