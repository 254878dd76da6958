"""A filter of fixed size for 64-bit hashes that every task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """Says whether a hash may be among those of a column; a full filter only lets more through."""

    def __init__(self, hashes: DataFrame, column: str, size_bits: int = 27):
        self.mask = np.uint64((1 << size_bits) - 1)
        place = F.col(column).bitwiseAND(F.lit(int(self.mask)))
        cells = (hashes.groupBy(F.shiftright(place, 6).alias("cell"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")).toArrow())
        bits = np.zeros(1 << (size_bits - 6), np.uint64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes & self.mask
        return (self.bits.value[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
