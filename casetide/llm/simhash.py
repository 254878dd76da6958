"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.components import connected_components
from casetide.llm.scratch import Scratch

FANOUT = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text: per bit, whether over half of the shingles' hashes have it.

    Words are split at ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words has the
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist(), strict=False)),
                         np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the groups of each pair (a, b) one label, the smallest, in place."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_within(values: np.ndarray, distance: int) -> np.ndarray:
    """Groups distinct 64-bit values that are joined by chains of differences of at most ``distance`` bits.

    The values are sorted by Gray rank, so that neighbours share many bits. Each
    node of the index holds the bits that all values below it have set, and those
    that all have clear. Two nodes' values differ at least where one's set bits
    meet the other's clear bits; pairs of nodes that differ in more than
    ``distance`` bits are dropped as a whole, as are pairs whose values already
    form one group. Returns each value's group as the place of its first member
    in Gray order.
    """
    order = np.argsort(_gray_rank(values), kind="stable")
    level = (values[order], ~values[order])
    levels = [level]
    while len(level[0]) > FANOUT:
        cuts = np.arange(0, len(level[0]), FANOUT)
        level = tuple(np.bitwise_and.reduceat(bits, cuts) for bits in level)
        levels.append(level)
    labels = np.arange(len(values))
    left, right = np.triu_indices(len(level[0]))
    work = [(len(levels) - 1, left, right)]
    while work:
        depth, left, right = work.pop()
        if len(left) > 4096:
            work += [(depth, left[4096:], right[4096:])]
            left, right = left[:4096], right[:4096]
        ones, zeros = levels[depth]
        near = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right])) <= distance
        left, right = left[near], right[near]
        if not depth:
            join_labels(labels, left, right)
            continue
        span = FANOUT**depth
        cuts = np.arange(0, len(labels), span)
        least, most = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
        one = (least[left] == most[left]) & (least[right] == most[right]) & (least[left] == least[right])
        left, right = left[~one], right[~one]
        below = len(levels[depth - 1][0])
        a = (left[:, None, None] * FANOUT + np.arange(FANOUT)[None, :, None])
        b = (right[:, None, None] * FANOUT + np.arange(FANOUT)[None, None, :])
        a, b = np.broadcast_arrays(a, b)
        real = (a <= b) & (b < below) & (a < below)
        if real.any():
            work.append((depth - 1, a[real], b[real]))
    groups = np.empty(len(values), np.int64)
    groups[order] = order[labels]
    return groups


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of each key that has two or more; the first column is the key, by which they are sorted."""
    held = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
        *done, held = np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1)
        yield from (group for group in done if len(group) > 1)
    if len(held) > 1:
        yield held


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, scratch: Scratch) -> DataFrame:
    """Links documents whose fingerprints differ in at most ``distance`` bits, and names each one's group.

    ``docs(doc_id, text, ...)`` gives one row per row: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that
    links reach, itself included. Texts without words have the fingerprint 0 and
    are linked like others. Rows without a ``doc_id`` link only through their
    fingerprint's other rows; a component of such rows alone has the id null.

    Equal fingerprints are one row from the start. The 64 bits are cut into
    ``distance + 2`` blocks: two fingerprints within the distance agree in at
    least two of them, so they meet under one of the pairs of blocks. Within
    such a key, an index in Gray order finds the links.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = scratch.store(read.mapInArrow(fingerprints, "doc_id long, print long"), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))

    cuts = [64 * k // (distance + 2) for k in range(distance + 3)]
    block = [F.expr(f"shiftrightunsigned(print, {a}) & {(1 << (b - a)) - 1}L") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    width = max(b - a for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    pairs = list(combinations(range(distance + 2), 2))
    keys = F.array(*[F.lit(n << (2 * width)).bitwiseOR(F.shiftleft(block[i], width)).bitwiseOR(block[j]) for n, (i, j) in enumerate(pairs)])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            nodes = rows[:, 2]
            group = link_within(np.ascontiguousarray(rows[:, 1]).view(np.uint64), distance)
            moved = np.flatnonzero(group != np.arange(len(group)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[group[moved]])], names=["a", "b"])

    keyed = (classes.where("node is not null").select(F.explode(keys).alias("key"), "print", "node")
             .repartition("key").sortWithinPartitions("key"))
    components = connected_components(keyed.mapInArrow(links, "a long, b long"), scratch)
    named = classes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
