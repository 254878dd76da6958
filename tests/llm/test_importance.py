"""Importance resampling and ranking against plain loops. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from casetide.llm.crc_grams import word_grams
from casetide.llm.importance import resample
from casetide.llm.ranking import exact_ranks
from casetide.llm.scratch import Scratch


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def odd_texts():
    rng = random.Random(1)
    made = ["".join(rng.choice("aB0 é-z_日 ") for _ in range(rng.randrange(0, 60))) for _ in range(300)]
    return [*made, None, "", "x" * 300 + " b " + "Y" * 70_000 + " q", "a", "b"]


def test_checksums_of_word_runs_equal_zlib():
    texts = odd_texts()
    for size in (1, 50, 1_000_000):
        got = {first + k: (n, sorted(sums[owner == k].tolist())) for first, words, owner, sums in word_grams(pa.array(texts), size)
               for k, n in enumerate(words.tolist())}
        assert all(got[k] == (features(t)[0], sorted(features(t)[1])) for k, t in enumerate(texts))


def test_resampling_equals_plain_loops(spark):
    rng = random.Random(3)
    texts = odd_texts() + [" ".join(rng.choice(["apple", "pear", "Stone", "iron", "x1"]) for _ in range(rng.randrange(10, 80))) for _ in range(300)]
    goal = ["Apple pear apple pear", None, "pear apple"]
    held = [features(t) for t in texts]
    source, target = (Counter(f % 10_000 for _, fs in many for f in fs) for many in (held, map(features, goal)))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    want = {}
    for doc, (words, fs) in enumerate(held):
        weight = sum(math.floor(1000 * math.log((target[f % 10_000] + 1) * s_all / ((source[f % 10_000] + 1) * t_all))) for f in fs)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        want[doc] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((d for d in want if held[d][0] >= 20), key=lambda d: (-want[d][2], d))
    for rank, doc in enumerate(order[:len(order) * 5 // 100], 1):
        want[doc][3] = rank
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, rank string")
    goals = spark.createDataFrame([(t,) for t in goal], "text string")
    got = {r.doc_id: list(r)[1:] for r in resample(docs, goals, Scratch(spark, "resample")).collect()}
    assert got == want
    assert resample(docs.limit(0), goals.limit(0), Scratch(spark, "resample")).count() == 0


def test_ranks_of_frequent_values(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, rng.randrange(50)]), rng.randrange(3)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = sorted(exact_ranks(table, ["a", "b"], Scratch(spark, "ranks"), segment_rows=100, samples=500).collect(), key=lambda r: r.position)
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r.position for r in got] == list(range(1, 3001))
