"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied; its result is written and read again, so a stage
never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import decontamination, line_dedup, piece_encoding, quality_rules, simhash
from signalyard.llm.staging import chosen, numbered, staged
from signalyard.llm.vocabulary import load_vocabulary


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return chosen(quality_rules.judged(docs), F.col("kept"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines; a document of nothing else goes."""
    kept = line_dedup.without_repeated_lines(docs).where("n_kept > 0")
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest doc_id."""
    rows = numbered(docs, "doc_id")
    groups = simhash.near_duplicates(rows.select("number", "row.text"), key="number")
    first = groups.where("number = component_id").select("number")
    return rows.join(first, "number", "left_semi").select("row.*")


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return chosen(decontamination.contamination(docs, items), ~F.col("contaminated"))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left: doc_id, ids and the text they decode to."""
    vocabulary = load_vocabulary()
    return piece_encoding.decode(piece_encoding.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-copy dedup", near_copies),
    ("benchmark decontamination", benchmarks),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
