"""Removes passages of words that occur more than once in a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.hash_filter import HashFilter
from casetide.llm.ranking import numbered_texts
from casetide.llm.scratch import Scratch
from casetide.llm.word_hashes import word_hashes

ANCHOR_WORDS = 8
MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, ANCHOR_WORDS + 1)], np.uint64)
FILTER_BITS = 26


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` values in a row is, the first one if there are several."""
    least, places, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        places = np.where(least[:-step] <= least[step:], places[:-step], places[step:])
        least = np.minimum(least[:-step], least[step:])
        size += step
    return places


def runs(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the windows of a text into runs that share an anchor.

    A window's anchor is the eight words in it with the smallest hash, so equal
    windows have equal anchors wherever they stand. Returns each run's first
    window, the end of its last one in words, and its anchor's hash.
    """
    hashes = word_hashes(text)
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    last = len(hashes) - ANCHOR_WORDS + 1
    grams = sum((hashes[k:k + last] * MULTIPLIERS[k] for k in range(ANCHOR_WORDS)), np.zeros(last, np.uint64))
    grams ^= grams >> np.uint64(29)
    anchors = _first_least(grams, window - ANCHOR_WORDS + 1)
    starts = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
    return starts, np.append(starts[1:], len(anchors)) - 1 + window, grams[anchors[starts]]


def repeated_words(texts: list[str], counts: list[int], window: int) -> np.ndarray:
    """Which words of each run lie in a window that occurs twice or more, as bits of an integer.

    ``counts`` says how often each text occurs. Every word becomes one letter.
    Counting the windows confirms the passages that recur; an Aho-Corasick
    automaton of these passages then finds each place where one stands.
    """
    import ahocorasick

    letters: dict[str, str] = {}
    spelled = ["".join([letters.setdefault(w, chr(len(letters) + (0 if len(letters) < 0xD800 else 0x800))) for w in t.split(" ")]) for t in texts]
    seen: Counter[str] = Counter()
    for text, count in zip(spelled, counts, strict=True):
        for k in range(len(text) - window + 1):
            seen[text[k:k + window]] += count
    automaton = ahocorasick.Automaton()
    for text in spelled:
        begin = None
        for k in range(len(text) - window + 2):
            repeats = k <= len(text) - window and seen[text[k:k + window]] > 1
            if repeats and begin is None:
                begin = k
            elif not repeats and begin is not None:
                automaton.add_word(text[begin:k + window - 1], k + window - 1 - begin)
                begin = None
    covered = np.zeros(len(texts), np.uint64)
    if len(automaton):
        automaton.make_automaton()
        for place, text in enumerate(spelled):
            bits = 0
            for end, length in automaton.iter(text):
                bits |= ((1 << length) - 1) << (end + 1 - length)
            covered[place] = bits
    return covered.view(np.int64)


def _crowded_windows(distinct: DataFrame, window: int) -> DataFrame:
    """What ``repeated_words`` gives, for runs whose anchor is too frequent for one task: Spark counts all their windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id1, id2, n, run in zip(*(batch[c].to_pylist() for c in ("id1", "id2", "n", "run")), strict=True):
                words = run.split(" ")
                places = range(len(words) - window + 1)
                yield pa.RecordBatch.from_arrays([pa.array([x] * len(places), pa.int64()) for x in (id1, id2, n)]
                                                 + [pa.array(places, pa.int32()), pa.array([" ".join(words[k:k + window]) for k in places], pa.string())],
                                                 names=["id1", "id2", "n", "place", "words"])

    every = distinct.mapInArrow(windows, "id1 long, id2 long, n long, place int, words string")
    every = every.select("id1", "id2", "n", "place", F.xxhash64("words").alias("w1"), F.xxhash64(F.lit(1), "words").alias("w2"))
    repeated = every.groupBy("w1", "w2").agg(F.sum("n").alias("times")).where("times > 1").select("w1", "w2")
    covered = F.bit_or(F.expr(f"shiftleft({(1 << window) - 1}L, place)")).alias("covered")
    return every.join(repeated, ["w1", "w2"]).groupBy("id1", "id2").agg(covered)


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, window: int = 35, shard_runs: int = 8_000) -> DataFrame:
    """Removes each word that lies in a window of ``window`` words which also starts anywhere else.

    Words are what ASCII white space divides, unchanged. Windows are judged on the
    texts as they come, within one document and across all. ``docs(doc_id, text,
    ...)`` gives one row per row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the kept words with one space between. A null or empty text has no words.
    Rows with a null ``doc_id``, or with one that others have too, are documents of their own. ``window`` is 8 to 36, so that the
    words of a run fit the bits of an integer.

    A first pass counts the anchors of all windows. A filter of fixed size
    remembers those that occur twice; a full filter only lets more runs through.
    A second pass takes the runs with such anchors. Equal runs become one with a
    count, and those with the same anchor meet in one of many shards, each with
    an automaton of its own. Anchors with more than ``shard_runs`` runs, such as a
    phrase that everyone uses, have all their windows counted by Spark instead.
    What is found goes back to the documents that it concerns; the texts of the
    others are not shuffled. Each step's result is written, and what only it
    needed goes, so the steps do not take disk at the same time.
    """
    numbered = numbered_texts(docs, scratch)
    texts = numbered.select("doc", "text")
    size = np.uint64((1 << FILTER_BITS) - 1)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs((t.as_py() or "").encode(), window)[2] for t in batch.column(0)]
            values, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    repeated = texts.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    place = F.col("anchor").bitwiseAND(F.lit(int(size)))
    cells = (repeated.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded = (text.as_py() or "").encode()
                starts, ends, hashes = runs(encoded, window)
                cell = hashes & size
                maybe = (known.value[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
                words = encoded.split() if maybe.any() else []
                rows += [(doc_id, a, h, b" ".join(words[a:b]).decode()) for a, b, h in
                         zip(starts[maybe].tolist(), ends[maybe].tolist(), hashes[maybe].view(np.int64).tolist(), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                             names=["doc_id", "start", "anchor", "run"])

    found = scratch.store(texts.mapInArrow(candidates, "doc_id long, start long, anchor long, run string"), "runs")
    run_id = [F.xxhash64("run").alias("id1"), F.xxhash64(F.lit(1), "run").alias("id2")]
    kinds = found.select("anchor", F.xxhash64("run").alias("run")).distinct().groupBy("anchor").count()
    crowded = scratch.store(kinds.where(F.col("count") > shard_runs).select("anchor"), "crowded")
    shards = max(1, found.count() // shard_runs)

    def locate(shard: pd.DataFrame) -> pd.DataFrame:
        shard["covered"] = repeated_words(shard["run"].tolist(), shard["n"].tolist(), window)
        return shard.loc[shard["covered"] != 0, ["id1", "id2", "covered"]]

    distinct = found.groupBy("anchor", "run").agg(F.count("*").alias("n")).select("anchor", *run_id, "run", "n")
    others = None
    if not crowded.isEmpty():
        others = _crowded_windows(distinct.join(crowded, "anchor").drop("anchor"), window)
        distinct = distinct.join(crowded, "anchor", "left_anti")
    covered = (distinct.select(F.pmod("anchor", F.lit(shards)).alias("shard"), "id1", "id2", "run", "n")
               .groupBy("shard").applyInPandas(locate, "id1 long, id2 long, covered long"))
    covered = scratch.store(covered if others is None else covered.union(others), "covered")
    places = (found.select("doc_id", "start", *run_id).join(covered, ["id1", "id2"])
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("covered").alias("covered")))
    places = scratch.store(places.withColumnRenamed("doc_id", "doc"), "places")
    for used in (found, crowded, covered):
        scratch.drop(used)
    touched = HashFilter(places.select(F.xxhash64("doc").alias("hash")), "hash")

    @F.pandas_udf("boolean")
    def may_have_places(hashes: pd.Series) -> pd.Series:
        return pd.Series(touched.may_have(hashes.to_numpy().view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit = np.arange(64, dtype=np.uint64)
        for batch in batches:
            out = []
            for doc_id, text, starts, masks in zip(batch.column(0).to_pylist(), *(batch.column(k) for k in (1, 2, 3)), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 64, bool)
                if starts.is_valid:
                    marks = (np.array(masks.as_py(), np.int64).view(np.uint64)[:, None] >> bit & np.uint64(1)).astype(bool)
                    gone[(np.array(starts.as_py())[:, None] + np.arange(64))[marks]] = True
                gone = gone[:len(words)]
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
                out.append((doc_id, len(words), int(gone.sum()), b" ".join(kept).decode()))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                             names=["doc_id", "n_words", "n_removed", "text"])

    asked = numbered.select("doc", "doc_id", "text", may_have_places(F.xxhash64("doc")).alias("touched"))
    whole = asked.where("not touched").select("doc_id", "text", F.lit(None).cast("array<long>").alias("starts"), F.lit(None).cast("array<long>").alias("covered"))
    marked = asked.where("touched").join(places, "doc", "left").select("doc_id", "text", "starts", "covered")
    return whole.union(marked).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
