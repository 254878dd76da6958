"""Token ids of whole texts from a byte-level BPE vocabulary, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

from casetide.llm.worker_tables import keep_only

# White space as the vocabulary's split pattern knows it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Borders that no token crosses: the split pattern never joins other characters
# with white space after them, and of a run of white space only the last
# character can join the next word.
WORD = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")

# A word of Latin letters, which is one unit of the split pattern, with a line
# break before it or a point or comma after it.
PLAIN = re.compile("(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Words(dict):
    """Numbers words in order of first sight and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A text's ids are its words' ids in a row. The table of known words keeps about
    the first ``max_words``, which bounds memory and changes no result.
    Texts that contain an added token's string are encoded as a whole.
    """

    def __init__(self, tokenizer_path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.max_words = max_words
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words()
        self.units: dict[str, list[int]] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _unit(self, unit: str) -> list[int]:
        ids = self.units.get(unit)
        if ids is None:
            letters = unit.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
            if len(self.units) < self.max_words:
                self.units[unit] = ids
        return ids

    def _word(self, word: str) -> list[int]:
        plain = PLAIN.fullmatch(word)
        if plain:
            before, letters, after = plain.groups()
            ids = self._unit(letters)
            return (self._unit(before) if before else []) + ids + (self._unit(after) if after else [])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self) -> None:
        """Encodes the words seen for the first time and appends their ids to the table."""
        lists = [self._word(w) for w in self.words.new]
        self.words.new = []
        used = int(self.ends[-1])
        self.ends = np.append(self.ends, used + np.cumsum([len(x) for x in lists]))
        total = int(self.ends[-1])
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        self.ids[used:total] = np.fromiter(chain.from_iterable(lists), np.uint32, total - used)

    @staticmethod
    def _split(text: str) -> list[str]:
        """The text cut at every border of ``WORD``; plain texts have one before each space and line break."""
        if (not text.replace("\n", "").isprintable() or text.endswith(("\n\n", " "))
                or any(run in text for run in ("  ", " \n", "\n ", "\n\n\n"))):
            return WORD.findall(text)
        words = text.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f")
        return words if words[0] else words[1:]

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        known = len(self.words)
        words = [self._split(t) for t in texts]
        sizes = [len(w) for w in words]
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64, sum(sizes))
        if self.words.new:
            self._learn()
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        after = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])]
        if known > self.max_words:
            for word in list(self.words)[known:]:
                del self.words[word]
            self.ends = self.ends[:known + 1]
        return np.split(ids, after[np.cumsum(sizes)[:-1]])

    def encode(self, texts: Iterable[str | None], group_chars: int = 1_000_000) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit integers; none for null.

        Texts are taken in groups of about ``group_chars`` characters.
        """
        group: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if any(t in text for t in self.added):
                yield from self._encode_group(group) if group else ()
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size >= group_chars:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)


_encoder = lru_cache(maxsize=1)(WordEncoder)


def word_encoder(tokenizer_path: str) -> WordEncoder:
    """This process's encoder: a Python worker keeps its table of words from task to task."""
    keep_only("words", _encoder.cache_clear)
    return _encoder(tokenizer_path)
