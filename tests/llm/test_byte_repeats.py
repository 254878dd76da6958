"""Removal of repeated strings of bytes against all places compared. All texts are made up."""

from __future__ import annotations

import random

import pytest

from casetide.llm.byte_repeats import remove_repeats
from casetide.llm.scratch import Scratch


def expected(texts, window):
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - window + 1):
            if data[k:k + window] in seen:
                gone |= set(range(k, k + window))
            seen.add(data[k:k + window])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want.append((len(data), len(gone), sum(k - 1 not in gone for k in gone), kept))
    return want


def made_texts():
    rng = random.Random(7)
    shared = "".join(rng.choice("abcdé \n") for _ in range(300))
    texts = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += [texts[k][:20] + shared[(a := rng.randrange(200)):a + rng.randrange(100)] + texts[k + 1][:30] for k in range(39)]
    texts += [texts[3], texts[3], None, "", "ab" * 150, "\0" * 90, shared * 3]
    return texts + ["".join(rng.choices("xyz", k=15)) + " the phrase that everyone says " + "".join(rng.choices("xyz", k=15)) for _ in range(60)]


@pytest.mark.parametrize("shard_runs", [10, 20_000])
def test_repeats_equal_all_places_compared(spark, shard_runs):
    texts = made_texts()
    docs = spark.createDataFrame([(k * 3 - 50, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_removed string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, Scratch(spark, "bytes"), window=30, shard_runs=shard_runs).collect()}
    assert [(a, b, c, bytes(d)) for a, b, c, d in (got[k * 3 - 50] for k in range(len(texts)))] == expected(texts, 30)


def test_null_and_shared_ids_and_no_rows(spark):
    text = "a text of more than thirty bytes that stands in every row"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeats(docs, Scratch(spark, "bytes"), window=30).collect())
    assert got == [(False, 0), (False, len(text)), (True, 0), (True, len(text))]
    assert remove_repeats(docs.limit(0), Scratch(spark, "bytes")).count() == 0
