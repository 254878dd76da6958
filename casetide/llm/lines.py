"""Removes repeated and nearly repeated lines from a corpus, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.components import connected_components
from casetide.llm.scratch import Scratch

SHINGLE_CHARS = 10
BANDS, ROWS = 9, 3

# Up to this many lines under a band's key are compared each with all others.
MOST_COMPARED = 16

# Under larger keys, each line is compared with so many beside it before the rarest shingles decide.
BESIDE = 4

# Longs in the bitmap of a line's shingles.
WORDS = 8

# Each mask gives the 32-bit hashes another order; their leading bits are spread evenly.
MASKS = [((k << 27) | (0x2C957F2D * (2 * k + 1) & ((1 << 27) - 1))) - (1 << 32 if k >= 16 else 0) for k in range(BANDS * ROWS)]


def _starts(wide: Column) -> Column:
    """The places where shingles start in a line at two bytes a character; a shorter line is one shingle."""
    return F.sequence(F.lit(0), F.greatest(F.lit(0), (F.length(wide) / 2).cast("int") - SHINGLE_CHARS))


def _shingles(lines: DataFrame, *kept: str) -> DataFrame:
    """One row for each shingle of each line, with its hash ``h``, repeats included."""
    wide = lines.select(*kept, F.encode("line", "UTF-16BE").alias("wide"))
    return (wide.select(*kept, "wide", F.explode(_starts(F.col("wide"))).alias("start"))
            .select(*kept, F.hash(F.substring(F.col("wide"), F.col("start") * 2 + 1, F.lit(2 * SHINGLE_CHARS))).alias("h")))


def _signatures(lines: DataFrame) -> DataFrame:
    """Each distinct line with its first place and its bands."""
    texts = (lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.min("line").alias("line"))
             .select("line_id", "first.doc_id", "first.place", "line"))
    least = [F.min(F.col("h").bitwiseXOR(F.lit(m))).alias(f"m{k}") for k, m in enumerate(MASKS)]
    signed = _shingles(texts, "line_id", "doc_id", "place").groupBy("line_id", "doc_id", "place").agg(*least)
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)])
    return signed.select("line_id", F.struct("doc_id", "place").alias("first"), bands.alias("bands"))


def _bitmaps(shingles: DataFrame, gather: str) -> DataFrame:
    """For each line, a bitmap ``w0, w1, ...`` of its shingles and their number ``n``.

    ``gather`` is ``bit_or``, or ``bit_xor`` for rows that repeat no shingle,
    which tells long lines apart better.
    """
    words = [F.expr(f"{gather}(if((h & {WORDS - 1}) = {w}, shiftleft(1L, shiftright(h, 3) & 63), 0L))").alias(f"w{w}") for w in range(WORDS)]
    return shingles.groupBy("line_id").agg(F.count("*").alias("n"), *words)


def _may_be_similar(left: str, right: str, total: Column, least_similarity: float) -> Column:
    """False only for pairs that cannot be similar: each bit that differs stands for a shingle that only one line has."""
    differing = sum((F.bit_count(F.col(f"{left}{w}").bitwiseXOR(F.col(f"{right}{w}"))) for w in range(WORDS)), F.lit(0))
    return differing <= total * ((1 - least_similarity) / (1 + least_similarity)) + 1e-6


def _candidates(lines: DataFrame) -> DataFrame:
    """Pairs of lines that agree in all minimum hashes of a band: under crowded keys each with the first line, else all."""
    key = Window.partitionBy("band")
    members = key.orderBy("line_id")
    before = F.collect_list("line_id").over(members.rowsBetween(1 - MOST_COMPARED, -1))
    beside = lines.select("line_id", F.explode("bands").alias("band")).select(
        "line_id", F.first("line_id").over(members).alias("first"), before.alias("before"), F.count("*").over(key).alias("n"))
    near = beside.select("line_id", F.explode(F.when(F.col("n") <= MOST_COMPARED, F.col("before")).otherwise(F.array("first"))).alias("other"))
    return near.where("other <> line_id").select(F.col("line_id").alias("a"), F.col("other").alias("b")).distinct()


def _crowds(lines: DataFrame) -> DataFrame:
    """The lines under each crowded key."""
    entries = lines.select("line_id", F.explode("bands").alias("band"))
    return entries.join(entries.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > MOST_COMPARED).select("band"), "band")


def _unsettled(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """The lines under crowded keys whose lines are not all in one component yet, with their component."""
    entries = (crowds.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
               .withColumn("component", F.coalesce("component", "line_id")))
    mixed = (entries.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    return entries.join(mixed, "band").select("line_id", "component").distinct()


def _beside(lines: DataFrame) -> DataFrame:
    """Pairs of lines from different components that stand close together under a key, in the order of their next band."""
    entries = lines.select("line_id", "component", "bands", F.posexplode("bands").alias("at", "band"))
    order = Window.partitionBy("band").orderBy(F.col("bands")[(F.col("at") + 1) % BANDS], "line_id")
    before = F.collect_list(F.struct("component", "line_id")).over(order.rowsBetween(-BESIDE, -1))
    near = entries.select("line_id", "component", before.alias("before")).select("line_id", "component", F.explode("before").alias("other"))
    return (near.where("component <> other.component")
            .select(F.greatest("line_id", "other.line_id").alias("a"), F.least("line_id", "other.line_id").alias("b")).distinct())


def _across_components(lines: DataFrame, scratch: Scratch, least_similarity: float) -> DataFrame:
    """Pairs of lines from different components, among them every pair that is similar.

    With the shingles of each line in one order, the rarest first, two similar
    lines share one of their first few. The shorter line needs fewer of them than
    the longer one, so what a template gives to all its lines seldom counts.
    """
    shingles = scratch.store(_shingles(lines, "line_id").distinct(), "shingles")
    ordered = (shingles.join(shingles.groupBy("h").agg(F.count("*").alias("n")), "h")
               .groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("ordered"))
               .join(lines.select("line_id", "component"), "line_id").join(_bitmaps(shingles, "bit_xor").drop("n"), "line_id").withColumn("size", F.size("ordered")))

    def first_ones(share: float) -> Column:
        return F.col("size") - F.ceil(F.col("size") * share - 1e-6).cast("int") + 1

    bits = [f"w{w}" for w in range(WORDS)]
    longer = (ordered.select("line_id", "component", *bits, "size", first_ones(2 * least_similarity / (1 + least_similarity)).alias("few"),
                             F.posexplode(F.slice("ordered", F.lit(1), first_ones(least_similarity))).alias("at", "entry"))
              .select("line_id", "component", *bits, "size", (F.col("at") < F.col("few")).alias("early"), F.col("entry.h").alias("h")))
    # Lines of a shingle's largest component are only compared with those outside it.
    counts = longer.groupBy("h", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("h").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n")).where("n > 1")
    longer = scratch.store(longer.join(largest.drop("n"), "h").withColumn("inside", F.col("component") == F.col("largest")).drop("largest"), "rarest")
    shorter = longer.where("early").select("h", F.col("line_id").alias("a"), F.col("component").alias("own"), F.col("size").alias("length"),
                                           F.col("inside").alias("within"), *[F.col(w).alias(f"own_{w}") for w in bits])
    fits = ((F.col("own") != F.col("component")) & (F.col("length") <= F.col("size")) & (F.col("length") >= F.col("size") * least_similarity - 1e-6)
            & _may_be_similar("own_w", "w", F.col("length") + F.col("size"), least_similarity))
    pairs = shorter.where("not within").join(longer.withColumnRenamed("h", "g"), (F.col("h") == F.col("g")) & fits).select("a", F.col("line_id").alias("b"))
    others = (shorter.where("within").join(longer.where("not inside").withColumnRenamed("h", "g"), (F.col("h") == F.col("g")) & fits)
              .select("a", F.col("line_id").alias("b")))
    return pairs.union(others).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_text(wanted: DataFrame, lines: DataFrame, most_sent_rows: int) -> DataFrame:
    """``wanted(line_id, first, ...)`` with each line's text, read again at its first place."""
    if wanted.count() <= most_sent_rows:
        wanted = F.broadcast(wanted)
    found = lines.withColumn("first", F.struct("doc_id", "place")).drop("doc_id", "place").join(wanted, ["line_id", "first"])
    return found.dropDuplicates(["line_id"])


def _similar(pairs: DataFrame, known: DataFrame, lines: DataFrame, scratch: Scratch, least_similarity: float, most_sent_rows: int) -> DataFrame:
    """Those of the pairs whose sets of shingles are similar enough; texts are only read for pairs whose bitmaps allow it."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    if pairs.count() <= most_sent_rows:
        wanted = F.broadcast(wanted)
    firsts = scratch.store(known.join(wanted, "line_id").select("line_id", "first"), "firsts")
    texts = scratch.store(_with_text(firsts, lines, most_sent_rows).select("line_id", "line"), "texts")
    bits = scratch.store(_bitmaps(_shingles(texts, "line_id"), "bit_or"), "bits")
    close = scratch.store(pairs.join(bits.toDF("a", "n_a", *[f"a{w}" for w in range(WORDS)]), "a")
                          .join(bits.toDF("b", "n_b", *[f"b{w}" for w in range(WORDS)]), "b")
                          .where(_may_be_similar("a", "b", F.col("n_a") + F.col("n_b"), least_similarity)).select("a", "b"), "close")
    ends = close.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    sets = _shingles(texts.join(ends, "line_id"), "line_id").groupBy("line_id").agg(F.collect_set("h").alias("shingles"))
    sets = scratch.store(sets, "sets")
    both = (close.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("total")))
    links = scratch.store(both.where(F.col("shared") >= least_similarity * (F.col("total") - F.col("shared"))).select("a", "b"), "similar")
    for used in (firsts, texts, bits, close, sets):
        scratch.drop(used)
    return links


def dedupe_lines(docs: DataFrame, scratch: Scratch, least_similarity: float = 0.8, most_sent_rows: int = 2_000_000) -> DataFrame:
    """Keeps one line of each group of equal or similar lines, the first by ``doc_id`` and place.

    Two lines are similar from a Jaccard similarity of ``least_similarity`` of
    their sets of ten-character shingles; groups join whatever is linked. Nine
    bands of three minimum hashes over all shingles find candidates; the exact
    similarity decides. Where many lines share a band's key, each is compared with
    the first one and some beside it; those that this does not join are compared
    by their rarest shingles, which misses none. Lines are what line breaks divide. Blank lines stay. A text whose lines all go becomes empty; null texts and rows
    without a ``doc_id`` stay as they are. Rows that share a ``doc_id`` must be
    equal, and are treated alike.

    Of the tables that are joined with all texts, those with at most
    ``most_sent_rows`` entries are sent to every task, and larger ones shuffled.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` and
    ``n_removed``, which replace columns of these names. Lines are known by a
    64-bit hash, and the shingles of two lines are compared by 32-bit ones.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = texts.where(F.length(F.trim("line")) > 0).select("doc_id", "place", "line", F.xxhash64("line").alias("line_id"))

    known = scratch.store(_signatures(lines), "lines")

    def similar(pairs: DataFrame) -> DataFrame:
        return _similar(pairs, known, lines, scratch, least_similarity, most_sent_rows)

    def unsettled(groups: DataFrame) -> DataFrame:
        return scratch.store(known.join(_unsettled(crowds, groups), "line_id"), "unsettled")

    groups = connected_components(similar(scratch.store(_candidates(known), "pairs")), scratch)
    crowds = scratch.store(_crowds(known), "crowds")
    crowded = unsettled(groups)
    if not crowded.isEmpty():
        links = similar(scratch.store(_beside(crowded), "beside"))
        groups = connected_components(links.union(groups.select("node", "component")), scratch)
        crowded = scratch.store(_with_text(unsettled(groups), lines, most_sent_rows), "crowded")
        links = similar(scratch.store(_across_components(crowded, scratch, least_similarity), "across"))
        groups = connected_components(links.union(groups.select("node", "component")), scratch)

    groups = groups.withColumnRenamed("node", "line_id")
    grouped = known.select("line_id", "first").join(groups, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    keepers = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    kept = grouped.join(keepers, "component").where("first = kept").select("line_id", "first")
    places = (lines.select("doc_id", "place", "line_id").join(kept, "line_id", "left")
              .select("doc_id", "place", F.coalesce(F.col("first") == F.struct("doc_id", "place"), F.lit(False)).alias("keep")))
    # The lines between those that go are slices of the text, so a document costs time in proportion to its lines.
    gone = places.where("not keep").groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("__gone"))

    gone = scratch.store(gone, "gone")
    if (gone.agg(F.sum(F.size("__gone"))).first()[0] or 0) <= most_sent_rows:
        gone = F.broadcast(gone)
    split = F.split("text", "\n")
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), "__gone"), F.concat("__gone", F.array(F.size(split))),
                      lambda before, after: F.slice(split, before + 2, after - before - 1))
    left = F.array_join(F.flatten(runs), "\n")
    marked = docs.drop("n_lines", "n_removed").join(gone, "doc_id", "left")
    return (marked.withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(split)),
                                "n_removed": F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")),
                                "text": F.when(F.col("__gone").isNull(), F.col("text")).otherwise(left)})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed"))
