"""Token files: the ids of a whole corpus in document order, any of them readable on its own.

A file set is a Parquet folder. Each row is a segment of whole documents: their
identifiers and lengths, and their ids as directly addressable codes (see
``codes``). Segments lie in ascending order of (shard, segment).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.llm import codes
from casetide.llm.encoding import word_encoder

LEVEL = "struct<chunks:binary,goes_on:binary,ranks:binary>"
SEGMENT_SCHEMA = (f"shard int, segment int, first long, n_tokens long, doc_ids array<long>, "
                  f"lengths array<long>, levels array<{LEVEL}>")
_ARROW_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))),
])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      segment_tokens: int = 1 << 18) -> None:
    """Encodes every text of ``docs(doc_id, text, ...)`` and writes the ids to ``path``.

    Documents lie in ascending ``doc_id``; rows that share one are ordered by
    text, a null ``doc_id`` comes first. ``end_id`` follows each document, so a
    null or empty text has that one id. Other columns are left out. A segment is
    closed once it holds ``segment_tokens``; a longer document has one of its
    own. An empty table gives an empty file set.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            row = {"shard": shard, "segment": segment, "first": first, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(p) for p in parts], "levels": codes.encode(ids)}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                if held and held + len(ids) > segment_tokens:
                    yield close()
                    segment, first, held, doc_ids, parts = segment + 1, first + held, 0, [], []
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids)
        if held:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with the place of their first token in the whole corpus.

    The running sum goes over one row per shard, as many as the writing job had
    tasks. It is small enough to be sent to every task.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return segments.join(F.broadcast(shards), "shard").withColumn("first", F.col("first") + F.col("base")).drop("base")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids, decoded from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids``, little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, doc_ids, lengths, levels in zip(*(batch.column(i) for i in range(4)), strict=True):
                data = codes.decode(levels.as_py()).astype("<u4").tobytes()
                sizes = np.array(lengths.as_py(), np.int64)
                starts = np.cumsum(sizes) - sizes
                ids = [data[4 * s:4 * (s + n)] for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + first.as_py()), pa.array(sizes), pa.array(ids, pa.binary())], schema=schema)

    read = _segments(spark, path).select("first", "doc_ids", "lengths", "levels")
    return read.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single ids: ``wanted(doc_id, place)`` with each one's ``token``.

    Only the segments that hold wanted documents are looked into, and in them
    only the wanted places. Places outside a document, and documents that the
    files lack, give no row.
    """
    lookup = F.udf(lambda levels, at: codes.element(levels, at), "long")
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    inside = (segments.select("shard", "segment", "lengths", F.posexplode("doc_ids").alias("k", "doc_id"))
              .select("shard", "segment", "doc_id", F.col("lengths")[F.col("k")].alias("n_tokens"),
                      F.aggregate(F.slice("lengths", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda a, x: a + x).alias("offset")))
    places = (wanted.select("doc_id", "place").join(inside, "doc_id")
              .where((F.col("place") >= 0) & (F.col("place") < F.col("n_tokens"))))
    return (places.join(segments.select("shard", "segment", "levels"), ["shard", "segment"])
            .select("doc_id", "place", lookup("levels", F.col("offset") + F.col("place")).alias("token")))
