"""Draws the documents of a corpus that are most like a target text, by importance resampling."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.crc_grams import word_grams
from casetide.llm.ranking import exact_ranks
from casetide.llm.scratch import Scratch

BUCKETS = 10_000


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of one to three words of ``texts(text, ...)`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, sums in word_grams(batch.column(0)):
                counts += np.bincount(sums % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket says for the target: 1000 times the logarithm of the two shares' ratio, rounded down."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def resample(docs: DataFrame, target: DataFrame, scratch: Scratch, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weighs all documents by how much more their words suit ``target`` than ``docs``, and draws the best.

    Both tables have a ``text``; ``docs`` also has a ``doc_id``. Features are all runs of
    one to three words, in lower case (A-Z only); a word is digits, letters and
    characters beyond ASCII. A document's ``weight`` sums the gains of its features.
    Its ``score`` adds noise that depends only on ``seed`` and ``doc_id``, so that the
    highest scores are a random draw without replacement by weight. Of the
    documents with ``least_words`` words, ``percent`` per cent are drawn; equal scores go by ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, which counts the drawn ones from 1 and is null for the others. A
    null or empty text has no features and the weight 0. Null ``doc_id``s share one noise and come last among equals.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, n_words, owner, sums in word_grams(batch.column(1)):
                own = slice(first, first + len(n_words))
                words[own] = n_words
                features[own] = np.bincount(owner, minlength=len(n_words))
                weights[own] = np.bincount(owner, gains[sums % BUCKETS], minlength=len(n_words))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weights))], names=["doc_id", "n_words", "n_features", "weight"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = read.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", (F.col("weight") + noise).cast("long"))

    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    keyed = scored.withColumns({"__short": (F.col("n_words") < least_words).cast("long"), "__down": -F.col("score"), "__id": last})
    ranked = scratch.store(exact_ranks(keyed, ["__short", "__down", "__id"], scratch), "ranked")
    drawn = ranked.where("__short = 0").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
