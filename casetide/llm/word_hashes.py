"""Hashes of all words of a text at once."""

from __future__ import annotations

import numpy as np

# One number for each byte, 0 for ASCII white space, and one for each place in a word.
BYTES = np.where(np.isin(np.arange(256), list(b" \t\n\v\f\r")), 0, np.arange(1, 257)).astype(np.uint64)
PLACES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order; words are what ASCII white space divides."""
    letters = BYTES[np.frombuffer(text + b" ", np.uint8)]
    ends = np.flatnonzero(letters == 0)
    starts = np.append(0, ends[:-1] + 1)
    places = np.arange(len(letters)) - np.repeat(starts, ends - starts + 1)
    letters *= PLACES[places & 255]
    hashes = np.add.reduceat(letters, starts)[ends > starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes ^ hashes >> np.uint64(29)
