"""The run-length index against all places compared. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from casetide.llm.run_index import RunIndex


def test_repeats_equal_all_places_compared():
    rng = random.Random(4)
    for alphabet, least in (("a", 3), ("ab", 6), ("\0ab\xff", 4), ("abcdefgh", 5)):
        base = "".join(rng.choice(alphabet) for _ in range(60))
        texts = [base[(a := rng.randrange(50)):a + rng.randrange(1, 40)] + rng.choice(alphabet) * rng.randrange(4) for _ in range(60)]
        texts = [t.encode("latin-1") for t in texts] + [b"a" * 40]
        index = RunIndex(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
        seen, want, at = set(), [], 0
        for t in texts:
            for k in range(len(t) - least + 1):
                want += [at + k] * (t[k:k + least] in seen)
                seen.add(t[k:k + least])
            at += len(t)
        assert index.repeats(least).tolist() == want


def test_repetitive_texts_have_few_runs():
    text = np.random.default_rng(1).integers(97, 123, 500).astype(np.uint8)
    index = RunIndex(np.tile(text, 40), np.full(40, 500))
    assert len(index.places) < 700 and len(index.repeats(100)) == 39 * 401
