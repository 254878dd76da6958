"""CRC-32 checksums of all runs of one to three words of many texts at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Digits, letters and everything beyond ASCII make words; A-Z become a-z, and 0 stands for all else.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 0 for b in range(256)], np.uint8)
ONES = np.uint32(0xFFFFFFFF)

# Checksums are taken without the usual start and end values here. So they are
# linear: that of two strings in a row is the first one's, moved on by the
# second one's length, xor the second one's.
BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _bits(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The linear map that sends bit k to ``columns[k]``, applied to each value."""
    on = (values[..., None] >> np.arange(32, dtype=np.uint32) & 1).astype(bool)
    return np.bitwise_xor.reduce(np.where(on, columns, np.uint32(0)), axis=-1)


@lru_cache(maxsize=None)
def _moves(digit: int) -> np.ndarray:
    """Tables that move a checksum on by d * 256**digit bytes, for each d below 256 and each of its four bytes."""
    one = 1 << np.arange(32, dtype=np.uint32)
    if digit == 0:
        by_one = one >> 8 ^ BYTE[one & 255]
    else:
        last = _moves(digit - 1)
        by_one = _moved_by(last, _moved_by(last, one, np.full(32, 255)), np.full(32, 1))
    steps = [one]
    for _ in range(255):
        steps.append(_bits(by_one, steps[-1]))
    places = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    return np.stack([_bits(columns, places) for columns in steps])


def _moved_by(tables: np.ndarray, sums: np.ndarray, steps: np.ndarray) -> np.ndarray:
    flat, at = tables.ravel(), steps.astype(np.int64) << 10
    return (flat[at + (sums & 255)] ^ flat[at + 256 + (sums >> 8 & 255)]
            ^ flat[at + 512 + (sums >> 16 & 255)] ^ flat[at + 768 + (sums >> 24)])


def _moved(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum, moved on by so many bytes."""
    out, digit = _moved_by(_moves(0), sums, lengths & 255), 1
    while (left := lengths >> (8 * digit)).any():
        out = _moved_by(_moves(digit), out, left & 255)
        digit += 1
    return out


@lru_cache(maxsize=1)
def _in_word() -> np.ndarray:
    """What a byte adds to its word's checksum, by the number of bytes after it (below 256)."""
    return np.stack([_moved(BYTE, np.full(256, n)) for n in range(256)]).ravel()


def word_grams(texts: pa.Array, group_bytes: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The checksums of all runs of one, two and three words, joined by one space.

    Texts are taken in groups of about ``group_bytes``. Yields for each group the
    number of its first text, each text's number of words, and for each run of
    words its text (from 0 within the group) and its CRC-32.
    """
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + group_bytes, "right")) - 1)
        yield begin, *_group_grams(data[ends[begin]:ends[end]], ends[begin:end + 1] - ends[begin])
        begin = end


def _group_grams(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = LETTERS[data]
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters > 0
    cut = np.zeros(len(letters) + 1, bool)
    cut[borders] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    if not len(starts):
        return np.zeros(len(borders) - 1, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
    lengths = stops - starts
    first = np.append(0, np.cumsum(lengths)[:-1])
    letters = letters[letters > 0]
    after = np.repeat(first + lengths, lengths) - 1 - np.arange(len(letters))
    words = np.bitwise_xor.reduceat(_in_word()[(np.minimum(after, 255) << 8) + letters], first)
    for k in np.flatnonzero(lengths > 256):
        word = letters[first[k]:first[k] + lengths[k]].tobytes()
        words[k] = np.uint32(zlib.crc32(word)) ^ ONES ^ _moved(np.array([ONES]), lengths[k:k + 1])[0]
    text = np.searchsorted(borders, starts, "right") - 1

    spaced = _moved(np.full(len(words), BYTE[32]), lengths) ^ words
    sums, sizes, owners = [words], [lengths], [text]
    for n in (1, 2):
        sums.append(_moved(sums[-1][:-1], lengths[n:] + 1) ^ spaced[n:])
        sizes.append(sizes[-1][:-1] + lengths[n:] + 1)
        owners.append(text[n:])
    # A run is one only if its first and last word are of the same text.
    whole = np.concatenate([owner == text[:len(owner)] for owner in owners])
    sums, sizes, owners = (np.concatenate(x)[whole] for x in (sums, sizes, owners))
    return np.bincount(text, minlength=len(borders) - 1), owners, sums ^ _moved(np.full(len(sums), ONES), sizes) ^ ONES
