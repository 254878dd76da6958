"""Directly addressable codes: compact integer sequences with access to any element.

A value is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Each
level has a bitmap of the values that go on in the next level, and a directory
of the number of set bits before each block of the bitmap. An element is read by
following its place through the levels; nothing before it is decoded.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512


def encode(values: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of unsigned 32-bit values; none for an empty one."""
    levels = []
    rest = values.astype(np.uint32)
    while len(rest):
        higher = rest >> np.uint32(8)
        goes_on = higher > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        padded = np.pad(goes_on, (0, -len(goes_on) % BLOCK_BITS)).reshape(-1, BLOCK_BITS).sum(1)
        levels.append({
            "chunks": (rest & np.uint32(255)).astype(np.uint8).tobytes(),
            "goes_on": bitmap.tobytes(),
            "ranks": (np.cumsum(padded) - padded).astype("<u4").tobytes(),
        })
        rest = higher[goes_on]
    return levels


def decode(levels) -> np.ndarray:
    """All values of a sequence."""
    values = np.empty(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        goes_on = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[goes_on] |= values << np.uint32(8)
        values = chunks
    return values


def element(levels, at: int) -> int:
    """The value at one place, from one chunk and one directory entry per level."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][at] << shift
        if not level["goes_on"][at >> 3] >> (at & 7) & 1:
            return value
        block = at // BLOCK_BITS
        before = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        bits = int.from_bytes(level["goes_on"][block * BLOCK_BITS // 8:(at >> 3) + 1], "little")
        at = before + (bits & ((1 << (at - block * BLOCK_BITS)) - 1)).bit_count()
        shift += 8
    raise ValueError("the last level goes on")
