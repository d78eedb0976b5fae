"""Find the vectors with the largest inner product by balanced posting lists.

Centroids fitted on a bounded sample split the vectors into lists of similar
size. A vector near a border is written to several lists. The centroids stand
in a neighbour graph in memory; a query walks it to the nearest centroids and
reads only their lists. How many lists that takes grows with the table, so it
is measured: some of the queries are compared with every vector, and all
queries read as many lists as these needed to find their neighbours. The
nearest few lists are read first; the others then return only vectors that beat
what was found there. Scores are exact inner products in double precision.

Inner products become distances by one more dimension that brings all vectors
to the same length. Of vectors that are equal in every component only as many
are indexed as a result can hold, so a vector repeated in a third of all rows
does not fill a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import lakeforge
from lakeforge.llm.tasks import map_batches, stored
from lakeforge.plans.workspace import ship_package

#: Vectors that the centroids are fitted on, at most, and the number of centroids.
SAMPLE_ROWS, MAX_LISTS = 20_000, 2_048
#: Vectors for each list, and rows of a list (or queries of it) that one task compares at a time.
LIST_ROWS, PART_ROWS = 500, 20_000
#: A vector goes to all lists up to this ratio of its least squared distance, and to so many at most.
BORDER_RATIO, COPIES = 1.15, 4
#: Lists that a query reads first, to learn which scores can still count in the others.
FIRST_LISTS = 8
#: A query reads the lists up to this ratio, so many at most, but never fewer than the measured number.
SEARCH_RATIO, RATIO_LISTS = 1.6, 48
#: Share of the true neighbours that the measured number of lists must hold, the queries it is measured on, and its least value.
RECALL, TRIED_QUERIES, LEAST_LISTS = 0.97, 200, 8
NEIGHBOURS = 16


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours, and to a few random ones that keep the graph in one piece."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, longest: float) -> CentroidGraph:
        rng = np.random.default_rng(7)
        points = _lifted(sample, longest)
        centroids = points[rng.choice(len(points), lists, replace=False)] if lists < len(points) else points.copy()
        for _ in range(12):
            own = _distances(points, centroids).argmin(axis=1)
            n = np.bincount(own, minlength=len(centroids))
            centroids = np.array([points[own == i].mean(axis=0) if n[i] else centroids[i] for i in range(len(centroids))])
            small, large = np.flatnonzero(n < 0.2 * n.mean()), np.argsort(-n)
            for i, j in zip(small, large, strict=False):  # a list that is far too small takes over part of a large one
                if n[j] > 1.8 * n.mean():
                    centroids[i] = points[rng.choice(np.flatnonzero(own == j))]
        near = np.argsort(_distances(centroids, centroids), axis=1)[:, 1:NEIGHBOURS + 1]
        far = rng.integers(0, len(centroids), (len(centroids), 4))
        return cls(centroids, np.hstack([near, far]), longest)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each point in order and their squared distances, by a walk with ``width`` candidates.

        Where one step of the walk would see as many centroids as there are, all are compared at once.
        """
        width = min(width, len(self.centroids))
        if width * self.links.shape[1] >= len(self.centroids):
            distance = np.maximum(_distances(points, self.centroids), 0)
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            return order, np.take_along_axis(distance, order, 1)
        start = np.unique(np.linspace(0, len(self.centroids) - 1, 4 * width).astype(int))
        found = np.tile(start, (len(points), 1))
        found, distance = self._nearest(points, found, width)
        while True:
            wider = np.hstack([found, self.links[found].reshape(len(points), -1)])
            closer, less = self._nearest(points, wider, width)
            if np.array_equal(closer, found):
                return found, distance
            found, distance = closer, less

    def _nearest(self, points: np.ndarray, candidates: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.sort(candidates, axis=1)
        distance = ((self.centroids[candidates] - points[:, None, :]) ** 2).sum(axis=2)
        distance[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes them all ``longest`` long."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0))])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries among lifted vectors: ``longest`` long, with nothing in the added component."""
    return np.pad(vectors * (longest / np.linalg.norm(vectors, axis=1, keepdims=True)), ((0, 0), (0, 1)))


def _usable(vectors: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """Vectors with an id and finite components that are not all zero."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns ``query_id``, ``rank``, ``vec_id``, ``score``: for each query the ``k`` nearest vectors but itself, all if there are fewer.

    Equal scores rank by the smaller id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those whose length
    differs from most. Ids should be unique; repeated ones keep one row.
    """
    single = all(df.schema[vector_col].dataType.simpleString() == "array<float>" for df in (vectors, queries))
    kind = "array<float>" if single else "array<double>"  # copies in many lists take no more room than the given vectors
    usable = stored(_usable(vectors, id_col, vector_col, kind), "vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    fits = F.size("vector") == common["size"]
    usable = usable.where(fits)
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    asked = stored(_usable(queries, id_col, vector_col, kind).where(fits), "queries")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query"))

    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE_ROWS / common["n"]))
    sample = np.array([r["vector"] for r in usable.where(part).select("vector").collect()] or [[1.0] * common["size"]])
    lists = max(1, min(MAX_LISTS, common["n"] // LIST_ROWS, len(sample) // 8))
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph.fit(sample, lists, common["longest"]))

    posted = stored(map_batches(indexed, _listed(graph), f"list int, id long, vector {kind}"), "lists")
    read = _lists_to_read(posted, distinct, graph, k)
    probes = stored(map_batches(distinct.select(F.col("query").alias("id"), "vector"), _listed(graph, read), f"list int, place int, id long, vector {kind}"), "probes")
    near = stored(_best(_compare(posted, probes.where(F.col("place") < FIRST_LISTS).withColumn("least", F.lit(None).cast("double")), k), k), "near")
    least = near.where(F.col("place") == k + 1).select(F.col("query").alias("id"), F.col("score").alias("least"))
    further = _compare(posted, probes.where(F.col("place") >= FIRST_LISTS).join(least, "id", "left"), k)
    top = _best(near.select("query", "id", "score").unionByName(further), k)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.groupBy("id", "vector").count().join(distinct, "vector").select(F.col("id").alias("query_id"), "query")
        .join(top.select("query", F.col("id").alias("vec_id"), "score"), "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` + 1 vectors of each query with their ``place``; a vector found in several lists counts once."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)


def _listed(graph, read: int | None = None):
    """Each vector once for every list that it is written to or, as a query, for every list that it reads: ``read`` at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = graph.value
        for batch in (b.slice(i, 1_000) for b in batches for i in range(0, len(b), 1_000)):
            vectors = _matrix(batch["vector"])
            if read is None:
                found, distance = g.search(_lifted(vectors, g.longest), COPIES)
            else:
                found, distance = g.search(_directions(vectors, g.longest), max(read, RATIO_LISTS))
            near = distance <= (BORDER_RATIO if read is None else SEARCH_RATIO) * distance[:, :1] + 1e-12
            near[:, RATIO_LISTS:] = False
            near[:, :read or 1] = True
            row, place = np.nonzero(near)
            columns = {"list": pa.array(found[row, place], pa.int32()), "place": pa.array(place, pa.int32()), "id": batch["id"].take(pa.array(row)), "vector": batch["vector"].take(pa.array(row))}
            if read is None:
                del columns["place"]
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _lists_to_read(posted: DataFrame, queries: DataFrame, graph, k: int) -> int:
    """How many of its nearest lists a query must read to find the share ``RECALL`` of its ``k`` true neighbours.

    Some queries are compared with all vectors; for each neighbour counts the nearest of the lists that hold it.
    """
    tried = queries.orderBy(F.xxhash64("query"), "query").limit(TRIED_QUERIES).collect()
    if not tried:
        return LEAST_LISTS
    ids, asked = np.array([r["query"] for r in tried]), np.array([r["vector"] for r in tried], np.float64)
    most = (k + 1) * COPIES  # rows that can stand before the last neighbour, with the query itself

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, held = np.empty((len(asked), 0)), np.empty((len(asked), 0, 2), np.int64)
        for batch in batches:
            rows = np.stack([batch["id"].to_numpy(), batch["list"].to_numpy()], axis=1)
            scores = asked @ _matrix(batch["vector"]).T
            top = np.argpartition(-scores, min(most, len(rows)) - 1, axis=1)[:, :most]
            score, held = np.hstack([score, np.take_along_axis(scores, top, 1)]), np.hstack([held, rows[top]])
            top = np.argsort(-score, axis=1, kind="stable")[:, :most]
            score, held = np.take_along_axis(score, top, 1), np.take_along_axis(held, top[:, :, None], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(asked), dtype=np.int32), score.shape[1])), pa.array(held[:, :, 0].ravel()), pa.array(held[:, :, 1].ravel().astype(np.int32)), pa.array(score.ravel())],
            ["place", "id", "list", "score"])

    near = map_batches(posted, best, "place int, id long, list int, score double").groupBy("place", "id").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists"))
    own = F.element_at(F.lit(ids.tolist()), F.col("place") + 1)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    true = near.where(F.col("id") != own).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("place", "lists").collect()
    if not true:
        return LEAST_LISTS
    g = graph.value
    position = np.argsort(g.search(_directions(asked, g.longest), len(g.centroids))[0], axis=1)
    needed = np.sort([position[r["place"], r["lists"]].min() + 1 for r in true])
    return max(LEAST_LISTS, int(needed[int(np.ceil(RECALL * len(needed))) - 1]))


def _compare(posted: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The best ``k`` + 1 of each list for each query that reads it, but nothing below the query's ``least`` score.

    Long lists and many queries are cut into parts.
    """
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.expr(f"CAST(ceil(count(*) / {PART_ROWS}) AS int)").alias(name))

    grid = parts(posted, "rows").join(parts(probes, "columns"), "list")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = posted.join(grid, "list").withColumn("r", place("rows")).withColumn("c", every("columns")).select("list", "r", "c", "id", "vector")
    right = probes.join(grid, "list").withColumn("c", place("columns")).withColumn("r", every("rows")).select("list", "r", "c", "id", "vector", "least")

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
            for at in range(0, len(asked), 500):
                some = np.stack(asked["vector"].iloc[at:at + 500]).astype(np.float64)
                rough = some @ vectors.T
                least = np.fmax(np.partition(rough, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))], asked["least"].iloc[at:at + 500].to_numpy(float))
                for query, vector, scores, low in zip(asked["id"].iloc[at:at + 500], some, rough, least, strict=True):
                    close = np.flatnonzero(scores >= low - 1e-9 * max(1, abs(low)))
                    exact = (vectors[close] * vector).sum(axis=1)  # equal vectors get equal sums, whatever their place
                    order = np.lexsort((ids[close], -exact))[:k + 1]
                    if len(order):
                        out.append(pd.DataFrame({"query": query, "id": ids[close][order], "score": exact[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    ship_package(posted.sparkSession, lakeforge)
    return left.groupBy("list", "r", "c").cogroup(right.groupBy("list", "r", "c")).applyInPandas(best, "query long, id long, score double")
