"""Prepares a text corpus for training: from raw documents to packed sequences of token ids.

Each stage takes (spark, documents, tables folder) and works on all documents
that the one before it kept. All but the last return the columns of the
documents table. Repeated rows of a document share its fate; documents without
an id are only graded and packed, since no other stage can name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import decontaminate, lines, packing, quality, simhash
from casetide.llm.queries import table, tokenizer_file
from casetide.llm.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.grade_model(docs, quality.ratings_from_labels(table(spark, tables, "labels")), n_grades=3)
    return quality.score_documents(docs, model).where("accepted").select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves one line of each group of equal or similar lines; a document that loses all of them stays, empty."""
    kept = lines.dedupe_lines(docs, Scratch(spark, "lines"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group with similar fingerprints."""
    groups = simhash.near_duplicates(docs, shingle_words=4, distance=4, scratch=Scratch(spark, "simhash"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that hold a copy of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, table(spark, tables, "benchmark"), Scratch(spark, "leaks"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs what is left into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is written and read again."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
