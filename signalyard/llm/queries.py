"""The corpus jobs: one function per operator, from a folder of tables to its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (
    bloom_lm,
    decontamination,
    html_content,
    importance_resampling,
    line_dedup,
    piece_encoding,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    toxic_passages,
    warc,
)
from signalyard.llm.vocabulary import load_vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them."""
    vocabulary = load_vocabulary()
    ids = piece_encoding.encode(_table(spark, folder, "documents"), vocabulary)
    return piece_encoding.decode(ids, vocabulary)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier one repeats."""
    kept = line_dedup.without_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_kept", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    judged = quality_rules.judged(_table(spark, folder, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in benchmark passages, and a digest of the items found."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(documents, _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    texts = html_content.extract(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credential-like spans, and those that look live."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "live_spans")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words and greedy word pieces."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), load_vocabulary())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, then read every record back."""
    return warc.read_records(warc.write_archives(_table(spark, folder, "pages")))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under word counts and under the n-gram model."""
    return bloom_lm.score(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn by it."""
    found = importance_resampling.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity under a model of the labelled ones, with its passages."""
    documents = _table(spark, folder, "documents")
    model = toxic_passages.train(documents, _table(spark, folder, "labels"))
    return toxic_passages.rated(documents, model)
