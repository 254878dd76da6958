"""Packs documents into training sequences of a fixed length by online best-fit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.encoding import word_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """A fixed number of open sequences, found by their free space.

    Bit ``f`` of ``spaces`` is set while an open sequence has ``f`` places left.
    The best fit is the lowest set bit at or above the wanted size. When one
    sequence too many is open, the fullest closes.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_begun = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes ``size`` more ids, and their offset there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.n_begun
            self.n_begun += 1
        left = space - size
        if left:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, most_open: int = 8192) -> DataFrame:
    """Places every document of ``docs(doc_id, text, ...)`` into sequences of at most ``capacity`` ids.

    ``end_id`` follows each text; a null text is empty. Only a document longer
    than ``capacity`` is cut, into full pieces after a first one that may be
    shorter. Each task packs the documents that it reads: those of one batch by
    falling length, batch after batch into the same open sequences. Memory holds
    one batch and ``most_open`` numbers, and nothing is shuffled. Repeated rows
    are packed as often as they occur, an empty table gives no rows, and other
    columns are left out.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there; pieces leave no gaps).
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        bins = OpenBins(capacity, most_open)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                pieces += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            pieces.sort(key=lambda p: -p[3])
            places = [bins.place(p[3]) for p in pieces]
            columns = [*zip(*pieces, strict=True), [base + n for n, _ in places], [o for _, o in places]] if pieces else [[]] * 7
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(packed, PIECE_SCHEMA)
