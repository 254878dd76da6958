"""Finds copies of benchmark items in training documents, edited ones included."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.scratch import Scratch
from casetide.llm.word_hashes import word_hashes

# Odd multipliers that give each word of an n-gram its own weight.
MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 33)], np.uint64)


def words_of(text: str | None) -> np.ndarray:
    """The hashes of a text's words, in lower case and without punctuation; what is only punctuation is no word."""
    words = " ".join((text or "").lower().split())
    return word_hashes(words.encode().translate(None, b".,;:!?\"'()[]{}*-"))


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    last = len(words) - size + 1
    return sum((words[k:k + last] * MIX[k] for k in range(size)), np.zeros(max(last, 0), np.uint64)) if last > 0 else words[:0]


def align(item: np.ndarray, words: np.ndarray, mismatch: float = 0.5, gap: float = 0.5) -> tuple[float, int]:
    """Smith-Waterman: the best local alignment's score, 1 for each word in common, and where in ``words`` it ends."""
    rise = gap * np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1)
    best, end = 0.0, 0
    for word in item:
        fresh = np.maximum(row - gap, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(words == word, 1.0, -mismatch))
        row = np.maximum.accumulate(fresh + rise) - rise
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _gram_hits(docs: DataFrame, wanted: np.ndarray, size: int) -> DataFrame:
    """Every place in the documents where one of the wanted n-grams begins."""
    mask = np.uint64((1 << 22) - 1)
    maybe = np.zeros(1 << 22, bool)
    maybe[wanted & mask] = True

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grams, places = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = _grams(words_of(text.as_py()), size)
                at = np.flatnonzero(maybe[found & mask])
                at = at[np.isin(found[at], wanted)] if len(at) else at
                ids.append(np.full(len(at), doc_id, np.int64))
                grams.append(found[at].view(np.int64))
                places.append(at.astype(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, grams, places)], names=["doc_id", "gram", "place"])

    read = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(hits, "doc_id long, gram long, place int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, seed_words: int = 4,
               least_score: float = 0.5, grams_at_once: int = 2_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a copy.

    ``docs(doc_id, text, ...)`` is read whole. The n-grams of ``benchmark(item_id,
    text, ...)`` are looked up in all documents, ``grams_at_once`` at a time. Wherever
    a document shares an n-gram with an item, Smith-Waterman aligns the item with
    the words around it, unless these hold too few of its words. What other
    documents hold has no influence. A pair counts from a score of ``least_score`` times the
    item's words. Items or documents without an id or without words give no
    pair; an item shorter than a seed cannot be found.

    Returns ``doc_id``, ``item_id``, ``score`` (the share of the item's words
    that agree, less the edits) and ``last_word`` (where the copy ends), one row
    for each pair.
    """
    def item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = _grams(words_of(text.as_py()), seed_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), item_id, np.int64)), pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)],
                    names=["item_id", "position", "gram"])

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    grams = scratch.store(items.mapInArrow(item_grams, "item_id long, position int, gram long"), "item_grams")
    parts = max(1, -(-grams.count() // grams_at_once))
    hits = None
    for part in range(parts):
        some = grams.where(F.pmod("gram", F.lit(parts)) == part).select("gram").distinct().toArrow()["gram"].to_numpy()
        found = _gram_hits(docs, np.sort(some.view(np.uint64)), seed_words)
        hits = found if hits is None else hits.union(found)
    hits = scratch.store(hits, "hits")

    places = (hits.join(grams, "gram").groupBy("doc_id", "item_id")
              .agg(F.collect_set(F.col("place") - F.col("position")).alias("begins")))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = words_of(row["text"])
                for shared in row["shared"]:
                    item_id = shared["item_id"]
                    if shared["item"] not in known:
                        if len(known) == 10_000:
                            known.clear()
                        known[shared["item"]] = words_of(shared["item"])
                    item = known[shared["item"]]
                    margin, best, upto = len(item) // 2 + 1, (0.0, 0), -1
                    for begin in sorted(shared["begins"]):
                        if begin + len(item) <= upto:
                            continue
                        low, upto = max(0, begin - margin), begin + len(item) + margin
                        # No alignment scores more than the item's words that are there at all.
                        if np.isin(item, words[low:upto]).sum() >= least_score * len(item):
                            score, end = align(item, words[low:upto])
                            best = max(best, (score, low + end - 1))
                    if best[0] >= least_score * len(item):
                        out.append({"doc_id": row["doc_id"], "item_id": item_id, "score": best[0] / len(item), "last_word": best[1]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = (places.join(items.withColumnRenamed("text", "item"), "item_id")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "begins")).alias("shared")))
    return (shared.join(texts, "doc_id").select("doc_id", "shared", "text")
            .mapInArrow(aligned, "doc_id long, item_id long, score double, last_word long")
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("last_word", "score").alias("last_word")))
