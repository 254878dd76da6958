"""A quality classifier for documents: ordinal regression on graded ratings over hashed words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.worker_tables import keep_only

HASH_BITS = 18
SYMBOLS = re.compile(rb"[^\x80-\xffA-Za-z0-9]+")


@lru_cache(maxsize=500_000)
def _features(word: bytes) -> tuple[int, ...]:
    """The places of a lower-case word and of the runs of symbols in it."""
    places = [word, *(b" " + s for s in SYMBOLS.findall(word))]
    return tuple(xxhash.xxh32_intdigest(p) >> (32 - HASH_BITS) for p in places)


def features(text: str | None) -> np.ndarray:
    """The distinct places of all words of a text; none for null."""
    keep_only("features", _features.cache_clear)
    found = set(chain.from_iterable(map(_features, set((text or "").lower().encode().split()))))
    return np.fromiter(found, np.uint32, len(found))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _weight(n: np.ndarray | int) -> np.ndarray | float:
    """What one feature of a document with ``n`` features counts."""
    return 1 / np.log2(2 + n)


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, l2: float = 5e-5, steps: int = 250,
        rate: float = 0.15, least_documents: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative-link regression: shared weights and ``n_grades - 1`` ordered thresholds.

    The chance of a grade of at most k is sigmoid(threshold k - score). Features
    of fewer than ``least_documents`` rows keep the weight 0.
    """
    sizes = np.array([len(r) for r in rows])
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    common = np.bincount(at, minlength=1 << HASH_BITS)[at] >= least_documents
    at, row = at[common], row[common]
    value = _weight(sizes)[row]
    below = np.arange(n_grades - 1)
    counts = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] + 0.5
    params = np.concatenate([np.zeros(1 << HASH_BITS), np.log(counts / (len(rows) + 1 - counts))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:-len(below)], params[-len(below):]
        score = np.bincount(row, weights[at] * value, minlength=len(rows))
        chances = np.column_stack([np.zeros(len(rows)), _sigmoid(thresholds - score[:, None]), np.ones(len(rows))])
        slopes = chances * (1 - chances)
        every = np.arange(len(rows))
        upper, lower = slopes[every, grades + 1], slopes[every, grades]
        likely = np.maximum(chances[every, grades + 1] - chances[every, grades], 1e-12)
        by_score = (upper - lower) / likely
        by_weight = np.bincount(at, by_score[row] * value, minlength=1 << HASH_BITS) / len(rows) + l2 * weights
        by_threshold = [((lower / likely)[grades == k + 1].sum() - (upper / likely)[grades == k].sum()) / len(rows) for k in below]
        slope = np.concatenate([by_weight, by_threshold])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[-len(below):].sort()
    return params[:-len(below)].astype(np.float32), params[-len(below):]


def grade_model(docs: DataFrame, ratings: DataFrame, n_grades: int, most_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fits the classifier on ``ratings(doc_id, grade)``; grades run from 0 (worst) to ``n_grades - 1``.

    At most ``most_rows`` rated documents take part, chosen by a hash of their
    ``doc_id``. Only their features leave the tasks that read them. Ratings that
    are null are left out; None is returned if none is left.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("grade").cast("int"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [features(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.binary()), batch.column(1)], names=["places", "grade"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            order = sorted(zip(table["places"].to_pylist(), table["grade"].to_pylist(), strict=True))
            weights, thresholds = fit([np.frombuffer(p, np.uint32) for p, _ in order], np.array([g for _, g in order]), n_grades)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([thresholds.tobytes()])], names=["w", "t"])

    model = (rated.mapInArrow(extract, "places binary, grade int").repartition(1)
             .mapInArrow(train, "w binary, t binary").collect())
    return (np.frombuffer(model[0].w, np.float32), np.frombuffer(model[0].t)) if model else None


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, least_chance: float = 0.5) -> DataFrame:
    """Adds ``expected_grade``, ``top_chance`` and ``accepted`` to every row of ``docs(text, ...)``.

    ``top_chance`` is the chance of the highest grade; a document is accepted
    from ``least_chance`` on. Whole texts are read. A null or empty text has no
    features and gets what the thresholds alone say. Without a model, both
    figures are null and every document is accepted. Columns of ``docs`` with
    these names are replaced.
    """
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "top_chance": F.lit(None).cast("double"),
                                 "accepted": F.lit(True)})
    weights, thresholds = model

    @F.pandas_udf("array<double>")
    def chances(texts):
        import pandas as pd

        out = []
        for text in texts:
            places = features(text)
            above = _sigmoid(weights[places].sum(dtype=np.float64) * _weight(len(places)) - thresholds)
            out.append([above.sum(), above[-1]])
        return pd.Series(out)

    scored = docs.withColumn("__chances", chances(F.col("text").cast("string")))
    return scored.withColumns({"expected_grade": F.col("__chances")[0], "top_chance": F.col("__chances")[1],
                               "accepted": F.col("__chances")[1] >= least_chance}).drop("__chances")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from ``labels(doc_id, quality, toxic)``: 0 toxic, 1 of low quality, 2 good; null without a rating."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
