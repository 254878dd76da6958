"""Removes every long string of bytes that a corpus already had before."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.hash_filter import HashFilter
from casetide.llm.ranking import numbered_texts
from casetide.llm.run_index import RunIndex
from casetide.llm.scratch import Scratch

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)

# Texts are hashed in parts of at most so many bytes.
PLACES = 1 << 24

# Keeps places of neighbouring documents apart; times a place in a text it fits a long.
SPREAD = 0x9E3779B1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ x >> np.uint64(29)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def runs(text: bytes, window: int, name_runs: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the windows of a text into runs that share an anchor.

    A window's anchor is the piece of a quarter to half its length in it that has the smallest hash,
    so equal windows have equal anchors wherever they stand. Returns each run's
    first window, its number of windows, its anchor's hash and, if ``name_runs``, a hash of all its bytes.
    """
    if len(text) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(text) > PLACES:
        half = len(text) // 2
        left, right = runs(text[:half + window - 1], window, name_runs), runs(text[half:], window, name_runs)
        return np.append(left[0], right[0] + half), *(np.append(a, b) for a, b in zip(left[1:], right[1:], strict=True))
    size, hashes = 1, np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    while 2 * size <= window // 2:
        hashes = _mixed(hashes[:-size] * STEP + hashes[size:])
        size *= 2
    # A hash's leading bits and its place in one number: the least one tells both.
    placed = hashes & ~np.uint64(PLACES - 1) | np.arange(len(hashes), dtype=np.uint64)
    least = _least_of_each(placed, window - size + 1)
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    counts = np.diff(np.append(starts, len(least)))
    anchors = hashes[least[starts] & np.uint64(PLACES - 1)]
    whole = counts.astype(np.uint64)
    if name_runs:
        # Four pieces of twice the anchor's length cover the longest run.
        pieces = _mixed(hashes[:-size] * STEP + hashes[size:])
        room = counts + window - 1 - 2 * size
        for k in range(4):
            whole = _mixed(whole * STEP + pieces[starts + room * k // 3])
    return starts, counts, anchors, whole


def _over_texts(texts: DataFrame, window: int, rows: Callable[..., list[np.ndarray]], schema: str, name_runs: bool = False) -> DataFrame:
    """What ``rows(doc, text, *runs)`` gives for all texts, as a table."""
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rows(doc, data, *runs(data, window, name_runs)) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                     if len(data := (text.as_py() or "").encode()) >= window]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=names)

    return texts.mapInArrow(read, schema)


def _crowded_repeats(pieces: DataFrame, window: int) -> DataFrame:
    """The repeated windows of runs whose anchor has too many different runs for one task: all windows are compared."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, anchor, run, text in zip(*(batch[c].to_pylist() for c in ("doc", "start", "anchor", "run", "piece")), strict=True):
                n = len(text) - window + 1
                yield pa.RecordBatch.from_arrays([pa.array([doc] * n), pa.array(range(start, start + n), pa.int32()), pa.array([anchor] * n), pa.array([run] * n),
                                                  pa.array(range(n), pa.int32()), pa.array([text[k:k + window] for k in range(n)])],
                                                 names=["doc", "at", "anchor", "run", "low", "window"])

    every = pieces.mapInArrow(windows, "doc long, at int, anchor long, run long, low int, window binary")
    first = every.groupBy("window").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (every.join(first, "window").where(F.struct("doc", "at") != F.col("first"))
            .select("anchor", "run", "low", (F.col("low") + 1).alias("high")))


def remove_repeats(docs: DataFrame, scratch: Scratch, window: int = 100, shard_runs: int = 20_000) -> DataFrame:
    """Removes each byte that a string of ``window`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in the
    same one. Texts are taken as UTF-8 and judged as they come, whole. Returns one row per row of
    ``docs(doc_id, text, ...)``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches)
    and ``kept``, the bytes that are left. A null text is empty. Rows with a null
    ``doc_id`` come last; those that share one are documents of their own, in any order.

    Equal strings have equal anchors, so only runs of windows whose anchor recurs
    can hold a repeat. Of equal runs the first one stands for all. Where an anchor has
    different runs, the first ones are gathered in shards of about ``shard_runs``, and each shard's
    run-length index gives the strings that they share. Anchors with more
    different runs than that have all their windows compared by Spark.
    """
    texts = numbered_texts(docs, scratch)

    def anchors(doc: int, text: bytes, starts, counts, anchor, run) -> list[np.ndarray]:
        return [np.sort(anchor).view(np.int64)]

    seen = _over_texts(texts.select("doc", "text"), window, anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    repeated = HashFilter(seen, "anchor")

    def candidates(doc: int, text: bytes, starts, counts, anchor, run) -> list[np.ndarray]:
        at = repeated.may_have(anchor)
        return [np.full(at.sum(), doc), starts[at].astype(np.int32), counts[at].astype(np.int32), anchor[at].view(np.int64), run[at].view(np.int64)]

    found = scratch.store(_over_texts(texts.select("doc", "text"), window, candidates, "doc long, start int, n int, anchor long, run long", name_runs=True), "runs")
    firsts = scratch.store(found.groupBy("anchor", "run").agg(F.min(F.struct("doc", "start", "n")).alias("first"), F.count("*").alias("times"))
                           .select("anchor", "run", "first.*", "times"), "firsts")
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    compared = scratch.store(firsts.join(mixed, "anchor").select("anchor", "run", "doc", "start", "kinds"), "compared")
    wanted = HashFilter(compared.select(F.col("doc").bitwiseXOR(F.col("start") * F.lit(SPREAD)).alias("place")), "place")

    def pieces(doc: int, text: bytes, starts, counts, anchor, run) -> list[np.ndarray]:
        at = np.flatnonzero(wanted.may_have((np.int64(doc) ^ starts * np.int64(SPREAD)).view(np.uint64)))
        cut = np.array([text[a:a + n + window - 1] for a, n in zip(starts[at].tolist(), counts[at].tolist(), strict=True)], object)
        return [np.full(len(at), doc), starts[at].astype(np.int32), cut]

    read = _over_texts(texts.select("doc", "text"), window, pieces, "doc long, start int, piece binary")
    compared = scratch.store(compared.join(read, ["doc", "start"]), "pieces")

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc", "start"], ignore_index=True)
        lengths = shard["piece"].str.len().to_numpy(np.int64)
        again = RunIndex(np.frombuffer(b"".join(shard["piece"]), np.uint8), lengths).repeats(window)
        begins = np.flatnonzero(np.diff(again, prepend=-2) > 1)
        owner = np.searchsorted(np.cumsum(lengths), again[begins], "right")
        low = again[begins] - (np.cumsum(lengths) - lengths)[owner]
        return pd.DataFrame({"anchor": shard["anchor"].to_numpy()[owner], "run": shard["run"].to_numpy()[owner],
                             "low": low, "high": low + np.diff(np.append(begins, len(again)))})

    few = compared.where(F.col("kinds") <= shard_runs)
    shards = max(1, few.count() // shard_runs)
    again = (few.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInPandas(search, "anchor long, run long, low int, high int")
             .union(_crowded_repeats(compared.where(F.col("kinds") > shard_runs), window)))
    ranges = again.groupBy("anchor", "run").agg(F.collect_list(F.struct("low", "high")).alias("again"))

    known = firsts.join(ranges, ["anchor", "run"], "left").where("times > 1 or again is not null")
    known = known.select("anchor", "run", F.col("doc").alias("first_doc"), F.col("start").alias("first_start"), "again")
    is_first = (F.col("doc") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    gone = F.when(is_first, F.col("again")).otherwise(F.array(F.struct(F.lit(0).alias("low"), F.col("n").alias("high"))))
    places = (found.join(known, ["anchor", "run"]).select("doc", "start", F.explode(gone).alias("gone"))
              .groupBy("doc").agg(F.collect_list(F.col("start") + F.col("gone.low")).alias("low"), F.collect_list(F.col("start") + F.col("gone.high")).alias("high")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, low, high in zip(batch.column(0).to_pylist(), *(batch.column(k) for k in (1, 2, 3)), strict=True):
                data = (text.as_py() or "").encode()
                if not low.is_valid:
                    out.append((doc_id, len(data), 0, 0, data))
                    continue
                lows, highs = (np.array(x.as_py()) for x in (low, high))
                change = np.bincount(lows, minlength=len(data) + 1) - np.bincount(highs + window - 1, minlength=len(data) + 1)
                removed = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                out.append((doc_id, len(data), int(removed.sum()), int((np.diff(removed, prepend=False) & removed).sum()), kept))
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(places, "doc", "left").select("doc_id", "text", "low", "high")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
