"""Near-duplicate vectors by search in a pruned neighbour graph, built on overlapping clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.components import connected_components
from casetide.llm.scratch import Scratch
from casetide.llm.simhash import join_labels

BLOCK = 256


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centers(sample: np.ndarray, n_centers: int, steps: int = 8) -> np.ndarray:
    """Cluster centres of a sample of unit vectors, by k-means on the sphere."""
    centers = sample[np.linspace(0, len(sample) - 1, n_centers).astype(int)].copy()
    for _ in range(steps):
        nearest = np.concatenate([(sample[k:k + 4096] @ centers.T).argmax(1) for k in range(0, len(sample), 4096)])
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centers)
    return centers


def _pruned(rows: np.ndarray, near: np.ndarray, found: np.ndarray, degree: int, slack: float) -> list[np.ndarray]:
    """Robust pruning: of each vector's candidates, nearest first, those that no kept one is ``slack`` times nearer to."""
    away = 2 - 2 * np.take_along_axis(near, found, 1)
    between = 2 - 2 * np.einsum("bid,bjd->bij", rows[found], rows[found])
    open_, chosen, own = np.ones(found.shape, bool), np.zeros(found.shape, bool), np.arange(len(found))
    for _ in range(degree):
        some = open_.any(1)
        if not some.any():
            break
        first = open_.argmax(1)
        chosen[own[some], first[some]] = True
        open_[own, first] = False
        open_ &= slack**2 * between[own, first] > away
    return [f[c] for f, c in zip(found, chosen, strict=True)]


def pruned_neighbours(rows: np.ndarray, degree: int = 24, pool: int = 64, slack: float = 1.2) -> list[np.ndarray]:
    """Each vector's neighbours in the graph: pruned ones of its nearest ``pool``, and of as many further away.

    In a dense group the nearest ones all lie inside it; the others lead out of it.
    """
    kept = [np.empty(0, np.int64)] * len(rows)
    ranks = np.arange(min(pool, len(rows) - 1))
    beyond = np.unique(np.geomspace(pool, max(pool, len(rows) - 2), pool).astype(np.int64)) if len(rows) > pool + 1 else ranks[:0]
    for begin in range(0, len(rows) if len(ranks) else 0, BLOCK):
        near = rows[begin:begin + BLOCK] @ rows.T
        own = np.arange(len(near))
        near[own, begin + own] = -2
        order = np.argsort(-near, axis=1, kind="stable")
        inside = _pruned(rows, near, order[:, ranks], degree, slack)
        outside = _pruned(rows, near, order[:, beyond], degree, slack) if len(beyond) else inside
        kept[begin:begin + BLOCK] = [np.union1d(a, b) for a, b in zip(inside, outside, strict=True)]
    return kept


def range_search(rows: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, least: float, slack: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, row) with a cosine of at least ``least`` that the graph leads to.

    ``neighbours`` has -1 where a row has fewer. A search walks greedily from the
    medoid towards its query, then widens from there, and from the query's own
    place, over every vector within the range and ``slack`` beyond it.
    """
    at = np.full(len(queries), int((rows @ rows.mean(0)).argmax()))
    best = np.einsum("qd,qd->q", rows[queries], rows[at])
    while True:
        options = neighbours[at]
        near = np.where(options >= 0, np.einsum("qd,qnd->qn", rows[queries], rows[options]), -2)
        step = near.argmax(1)
        reached = near[np.arange(len(at)), step]
        better = reached > best
        if not better.any():
            break
        at, best = np.where(better, options[np.arange(len(at)), step], at), np.maximum(best, reached)
    seen = np.zeros((len(queries), len(rows)), bool)
    seen[np.arange(len(queries)), at] = seen[np.arange(len(queries)), queries] = True
    query, row = np.nonzero(seen)
    pairs = []
    while len(query):
        near = np.concatenate([np.einsum("pd,pd->p", rows[queries[query[k:k + 65536]]], rows[row[k:k + 65536]]) for k in range(0, len(query), 65536)])
        hit = (near >= least) & (queries[query] != row)
        pairs.append((query[hit], row[hit]))
        wide = near >= least - slack
        fresh = np.zeros_like(seen)
        options = neighbours[row[wide]]
        fresh[np.repeat(query[wide], options.shape[1])[options.ravel() >= 0], options[options >= 0]] = True
        fresh &= ~seen
        seen |= fresh
        query, row = np.nonzero(fresh)
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


class _Links:
    """Counts the links of a shard's vectors and joins those that are linked.

    Two vectors may share several shards; the first of these counts their link.
    """

    def __init__(self, shard: pd.DataFrame):
        self.ids, self.copies, self.shards = shard["vec_id"].to_numpy(), shard["copies"].to_numpy(), np.stack(shard["shards"])
        self.own = shard["shard"].iloc[0]
        self.links, self.labels = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))

    def add(self, query: np.ndarray, row: np.ndarray) -> None:
        shared = (self.shards[query][:, :, None] == self.shards[row][:, None, :]).any(2)
        counted = np.where(shared, self.shards[query], np.iinfo(np.int64).max).min(1) == self.own
        self.links += np.bincount(query[counted], self.copies[row[counted]], minlength=len(self.ids)).astype(np.int64)
        join_labels(self.labels, query, row)

    def table(self) -> pd.DataFrame:
        return pd.DataFrame({"vec_id": self.ids, "links": self.links, "reached": self.ids[self.labels]})


LINKS = "vec_id long, links long, reached long"


def _search_shards(members: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """Per shard and vector: the links that no other shard counts, and the smallest vector that the shard's links reach."""
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "near": [ids[n] for n in pruned_neighbours(unit(shard["embedding"]))]})

    graph = members.groupBy("shard").applyInPandas(build, "vec_id long, near array<long>")
    graph = graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    graph = scratch.store(graph, "graph")

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id", ignore_index=True)
        ids, rows, found = shard["vec_id"].to_numpy(), unit(shard["embedding"]), _Links(shard)
        places = [np.searchsorted(ids, n) for n in shard["near"]]
        places = [p[(p < len(ids)) & (ids[np.minimum(p, len(ids) - 1)] == n)] for p, n in zip(places, shard["near"], strict=True)]
        neighbours = np.full((len(ids), max(1, *map(len, places)) if len(ids) > 1 else 1), -1)
        for k, p in enumerate(places):
            neighbours[k, :len(p)] = p
        for begin in range(0, len(ids), BLOCK):
            queries = np.arange(begin, min(begin + BLOCK, len(ids)))
            query, row = range_search(rows, neighbours, queries, least)
            found.add(queries[query], row)
        return found.table()

    return members.join(graph, "vec_id").groupBy("shard").applyInPandas(search, LINKS)


def _compare_shards(members: DataFrame, least: float, block_rows: int) -> DataFrame:
    """The same by comparing all vectors of a shard, of which every task holds two blocks of about ``block_rows``."""
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("vec_id", ignore_index=True)
        rows, found = unit(pair["embedding"]), _Links(pair)
        left, right = (np.flatnonzero(pair["block"] == pair[side]) for side in ("low", "high"))
        alone = pair["low"].iloc[0] == pair["high"].iloc[0]
        for begin in range(0, len(left), BLOCK):
            some = left[begin:begin + BLOCK]
            query, row = np.nonzero(rows[some] @ rows[right].T >= least)
            query, row = some[query], right[row]
            found.add(query[query != row], row[query != row])
            if not alone:
                found.add(row, query)
        return found.table()

    blocks = members.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = members.join(F.broadcast(blocks), "shard").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .groupBy("shard", "low", "high").applyInPandas(compare, LINKS))


def _recall(vectors: DataFrame, found: DataFrame, least: float, n_queries: int) -> float:
    """The share of their links that the search has found for some vectors, on average.

    Half of the vectors are taken from those with found links, the others from
    all. Each is compared with every vector. Where none has a link, none is missed.
    """
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    by_hash = [F.xxhash64("vec_id"), "vec_id"]
    linked = links.where("links > 0").orderBy(*by_hash).limit(n_queries // 2).select("vec_id")
    some = vectors.select("vec_id").orderBy(*by_hash).limit(n_queries // 2)
    asked = vectors.join(F.broadcast(linked.union(some).distinct()), "vec_id").join(links, "vec_id").select("vec_id", "embedding", "links").toPandas()
    ids, queries = asked["vec_id"].to_numpy(), unit(asked["embedding"])

    def compare(batches):
        for rows in batches:
            near = (queries @ unit(rows["embedding"]).T >= least) & (ids[:, None] != rows["vec_id"].to_numpy())
            yield pd.DataFrame({"vec_id": ids, "real": near @ rows["copies"].to_numpy()})

    real = (vectors.select("vec_id", "embedding", "copies").mapInPandas(compare, "vec_id long, real long")
            .groupBy("vec_id").agg(F.sum("real").alias("real")).where("real > 0").toPandas())
    both = real.merge(asked, on="vec_id")
    return float((both["links"] / both["real"]).mean()) if len(both) else 1.0


def near_duplicate_vectors(table: DataFrame, scratch: Scratch, least_cosine: float = 0.9, shard_rows: int = 800, overlap: int = 3,
                           sample_rows: int = 20_000, least_recall: float = 0.95, audited: int = 256, most_searched: int = 20_000) -> DataFrame:
    """Links vectors with a cosine of at least ``least_cosine``, and names each one's group.

    ``table(vec_id, embedding, ...)`` gives one row per row: ``vec_id``, ``n_links``
    (other vectors linked directly, copies included), ``component_id`` (the
    smallest ``vec_id`` that links reach, itself included) and ``kept``. Vectors
    that are null, empty, zero or not finite link with nothing, nor do those
    whose length is not the most common one. Rows without a ``vec_id`` are left out.

    Equal vectors are one from the start. Cluster centres, about one for
    ``shard_rows`` vectors, are fitted on a sample of ``sample_rows``; every vector
    goes to the shards of its ``overlap`` nearest centres. Each shard builds a
    pruned graph, the graphs are united, and every vector searches its shards.
    Links are verified in double precision. Shards of more than ``most_searched`` vectors
    are too dense for one task; blocks of them are compared in full. The links of ``audited`` vectors are
    then compared with those found among all vectors. Below ``least_recall``,
    all shards are compared in full, and then again with twice the overlap until the recall is reached.
    """
    table = table.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = table.where(_usable(F.col("embedding")))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if common is None:
        return alone
    usable = usable.where(F.size("embedding") == common.n)
    vectors = scratch.store(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    sample = unit(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()["embedding"])
    centers = fit_centers(sample, max(1, min(vectors.count() // shard_rows, len(sample) // 4)))

    in_full = False
    while True:
        overlap = min(overlap, len(centers))

        @F.pandas_udf("array<long>")
        def nearest(embedding: pd.Series) -> pd.Series:
            near = unit(embedding) @ centers.T
            return pd.Series(list(np.sort(np.argpartition(-near, overlap - 1, axis=1)[:, :overlap], axis=1)))

        members = scratch.store(vectors.withColumn("shards", nearest("embedding")), "members").withColumn("shard", F.explode("shards"))
        large = members.groupBy("shard").count().where(F.lit(in_full) | (F.col("count") > most_searched)).select("shard")
        found = _compare_shards(members.join(F.broadcast(large), "shard"), least_cosine, most_searched // 4)
        if not in_full:
            found = found.union(_search_shards(members.join(F.broadcast(large), "shard", "left_anti"), scratch, least_cosine))
        found = scratch.store(found, "links")
        if _recall(vectors, found, least_cosine, audited) >= least_recall or in_full and overlap == len(centers):
            break
        overlap, in_full = overlap * (2 if in_full else 1), True

    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")), scratch)
    linked = (found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .join(vectors, "vec_id").select("embedding", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component")))
    return (table.join(linked, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
