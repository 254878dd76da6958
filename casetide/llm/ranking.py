"""Exact ranks of all rows of a table, by parallel sorting with regular sampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casetide.llm.scratch import Scratch


def exact_ranks(rows: DataFrame, keys: list[str], scratch: Scratch, segment_rows: int = 1_000_000, samples: int = 100_000) -> DataFrame:
    """Adds ``position``, from 1, in ascending order of the long columns ``keys``, which hold no nulls.

    Every task sorts its own rows. Rows at regular distances in these sorted runs,
    about ``samples`` of them and one from each run at least, give the borders of
    segments of about ``segment_rows`` rows. Each segment gathers its rows from all
    runs and sorts them; the number of rows in the segments before it makes their
    places exact. Rows equal in all keys are told apart by where they stood, so that
    no value is too frequent for a segment.
    """
    runs = scratch.store(rows.sortWithinPartitions(*keys).withColumn("__seat", F.monotonically_increasing_id()), "runs")
    order = [*keys, "__seat"]
    total = runs.count()
    every = max(1, total // samples)
    picked = runs.where(F.col("__seat").bitwiseAND(F.lit((1 << 33) - 1)) % every == 0).select(*order).toPandas().sort_values(order)
    n_segments = max(1, -(-total // segment_rows))
    borders = picked.iloc[[k * len(picked) // n_segments for k in range(1, n_segments)]].to_numpy(np.int64).reshape(-1, len(order))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.stack([batch.column(c).to_numpy() for c in order], 1)
            both = np.concatenate([borders, own])
            sorted_ = np.lexsort(both.T[::-1])
            before = np.empty(len(both), np.int64)
            before[sorted_] = np.cumsum(sorted_ < len(borders))
            yield batch.append_column("__segment", pa.array(before[len(borders):]))

    schema = StructType([*runs.schema, StructField("__segment", LongType())])
    dealt = scratch.store(runs.mapInArrow(segments, schema), "segments")
    counts = dealt.groupBy("__segment").count().toPandas().sort_values("__segment")
    before = dealt.sparkSession.createDataFrame(
        list(zip(counts["__segment"].tolist(), (counts["count"].cumsum() - counts["count"]).tolist(), strict=True)), "__segment long, __before long")
    place = F.row_number().over(Window.partitionBy("__segment").orderBy(*order))
    return (dealt.withColumn("__place", place).join(F.broadcast(before), "__segment")
            .select(*rows.columns, (F.col("__before") + F.col("__place")).alias("position")))


def numbered_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts with a number that is unique and ascends with ``doc_id``; nulls come last."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if texts.where("doc_id is null").isEmpty() and texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts.withColumn("doc", F.col("doc_id"))
    keyed = texts.withColumn("__id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    return scratch.store(exact_ranks(keyed, ["__id"], scratch).withColumnRenamed("position", "doc"), "numbered")
