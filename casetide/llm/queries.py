"""The corpus operators applied to whole tables; every function takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import (
    byte_repeats,
    decontaminate,
    embeddings,
    importance,
    lines,
    packing,
    passages,
    quality,
    simhash,
    token_files,
    url_rules,
)
from casetide.llm.scratch import Scratch

# Hosts and paths that are blocked or allowed.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files, reads them back and gives each document's place and checksum."""
    path = Scratch(spark, "token_files").path("documents")
    token_files.write_token_files(table(spark, tables, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Finds the benchmark items of which training documents hold exact or edited copies."""
    return decontaminate.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"), Scratch(spark, "leaks"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, tables, "documents"), tokenizer_file(), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=4, distance=4, scratch=Scratch(spark, "simhash"))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Grades every document with a classifier fitted on the rated ones, and says which to keep."""
    docs = table(spark, tables, "documents")
    model = quality.grade_model(docs, quality.ratings_from_labels(table(spark, tables, "labels")), n_grades=3)
    return quality.score_documents(docs, model).select("doc_id", "expected_grade", "top_chance", "accepted")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Judges every page's url by the blocked and allowed hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_pages(table(spark, tables, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Keeps one line of each group of equal or similar lines and gives every document's remaining text."""
    kept = lines.dedupe_lines(table(spark, tables, "documents"), Scratch(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links all embeddings with a cosine of at least 0.9 and names each one's group."""
    return embeddings.near_duplicate_vectors(table(spark, tables, "embeddings"), Scratch(spark, "embeddings"))


def unrepeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Removes every passage of 35 words or more that occurs elsewhere and describes what each document keeps."""
    kept = passages.remove_repeated_passages(table(spark, tables, "documents"), Scratch(spark, "passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weighs all documents by their likeness to the benchmark's texts and ranks the five per cent that are drawn."""
    return importance.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"), Scratch(spark, "resample"))


def unrepeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Removes every string of 100 bytes that an earlier place already had and describes what each document keeps."""
    kept = byte_repeats.remove_repeats(table(spark, tables, "documents"), Scratch(spark, "bytes"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
