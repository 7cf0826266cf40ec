"""Nearest neighbours by inner product, over balanced posting lists.

Vectors are gathered in posting lists around centroids. A vector near a border
is put in every list whose centroid is almost as near as its nearest one, so a
query finds it from either side. A query reads the lists of its nearest centroids,
which are held in memory. How many it reads follows from the vectors themselves:
for some of the queries the true neighbours among the sampled vectors are found by
comparing all, and the lists read are those that hold nearly all of them.

Largest inner product becomes smallest distance by one more dimension, which
brings all stored vectors to the same length and is 0 for queries. Lists are
balanced: a long one is split into blocks of about ``BLOCK`` vectors, as are
the queries that read it, and each pair of blocks is one task's work.

A query first reads the few lists nearest to it. The worst of the ``k`` best found there
is a bound: from all its other lists only vectors that reach it are returned, so what is
gathered for a query depends on ``k``, not on the number of lists that it reads. Vectors
stored many times are read at most ``k + 1`` times, under their smallest
identifiers, which are all that can be among the nearest.

Centroids are fitted on a sample of ``SAMPLE`` vectors, and the number of lists to
read on that and ``TRIED`` queries; every vector is stored.
Vectors that are NULL, all zero, hold a NULL or non-finite number, or differ
in length from most others take no part, nor do those without an identifier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut

SAMPLE = 20_000
LIST_SIZE = 200
MOST_LISTS = 2048
BLOCK = 4096
BORDER = 1.08  # a list is given a vector up to this many times its nearest centroid's distance away
COPIES = 4
TRIED = 512
FOUND = 0.995  # share of the tried queries' neighbours that the lists read must hold


@dataclass
class Centroids:
    """Centroids, the length that stored vectors are brought to, list sizes, and the number of lists that a query reads."""

    points: np.ndarray
    length: float
    sizes: dict[int, int] = field(default_factory=dict)
    reach: int = 1

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that each stored vector belongs to."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        distance = np.sqrt(_distances(np.column_stack([vectors, rest]), self.points))
        near = np.argsort(distance, 1)[:, :COPIES]
        far = np.take_along_axis(distance, near, 1)
        return [row[d <= d[0] * BORDER] for row, d in zip(near, far, strict=True)]

    def by_distance(self, queries: np.ndarray) -> np.ndarray:
        """All lists, nearest first, for each query."""
        unit = queries / np.linalg.norm(queries, axis=1)[:, None]
        return np.argsort(_distances(np.column_stack([unit * self.length, np.zeros(len(unit))]), self.points), 1)

    def lists_for(self, queries: np.ndarray, enough: int) -> list[list[np.ndarray]]:
        """The lists that each query reads: first the nearest ones that hold ``enough`` vectors, then the others up to ``reach``."""
        sizes = np.array([self.sizes.get(x, 0) for x in range(len(self.points))])
        near = self.by_distance(queries)
        filled = (np.cumsum(sizes[near], 1) < enough).sum(1) + 1
        return [[row[:n], row[n : self.reach]] for row, n in zip(near, filled, strict=True)]

    def try_queries(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Sets ``reach`` so that the lists read hold nearly all of the ``k`` nearest ``vectors`` of each query."""
        needed = []
        for at in range(0, len(queries), 64):
            part = queries[at : at + 64]
            scores = part @ vectors.T
            scores[query_ids[at : at + 64, None] == ids] = -np.inf
            place = np.argsort(self.by_distance(part), 1)
            for row, own in zip(scores, place, strict=True):
                best = np.argsort(-row)[:k]
                needed += [own[lists].min() for lists in self.lists_of(vectors[best[row[best] > -np.inf]])]
        self.reach = 1 + int(np.quantile(needed, FOUND, method="higher")) if needed else len(self.points)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(vectors: np.ndarray, lists: int, length: float, rounds: int = 10, seed: int = 5) -> Centroids:
    """Centroids by k-means over sampled vectors."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    points = np.column_stack([vectors, rest])
    random = np.random.default_rng(seed)
    centroids = points[random.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([_distances(points[i : i + 2048], centroids).argmin(1) for i in range(0, len(points), 2048)])
        count = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return Centroids(centroids, length)


def _rows(column: pa.Array) -> np.ndarray:
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.float64)


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def compare(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` stored vectors of ``right`` that score best for each query of ``left``, if they reach its ``bound``."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(left) and len(right):
        ids = right["vec_id"].to_numpy()
        points = _rows(right["vector"].combine_chunks())
        bounds = left["bound"].to_numpy()
        for query, vector, bound in zip(left["query_id"].to_numpy(), _rows(left["query"].combine_chunks()), bounds, strict=True):
            # One fixed order of additions, so that equal vectors get equal scores.
            scores = np.einsum("nd,d->n", points, vector)
            scores[ids == query] = -np.inf
            if len(ids) > k + 1:
                least = np.partition(scores, len(ids) - k)[len(ids) - k]
                at = np.flatnonzero(scores >= least)
            else:
                at = np.arange(len(ids))
            best = at[np.lexsort((ids[at], -scores[at]))][:k]
            best = best[(scores[best] > -np.inf) & (scores[best] >= bound)]
            out["query_id"].append(np.full(len(best), query))
            out["vec_id"].append(ids[best])
            out["score"].append(scores[best])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *parts]).astype(kinds[c]) for c, parts in out.items()})


def _blocks(sizes: dict[int, int], key: Column) -> Column:
    """Number of blocks for the list ``key``."""
    counts = [F.lit(x) for k, n in sizes.items() if n > BLOCK for x in (k, -(-n // BLOCK))]
    return F.coalesce(F.create_map(*counts)[key], F.lit(1)) if counts else F.lit(1)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found to each query.

    ``is_query`` selects queries by ``vec_id``. A query's own identifier isn't
    among its neighbours. Ties go to the smaller ``vec_id``; ``score`` is the
    inner product in double precision. Repeated rows count once.
    """
    usable = _usable(vectors, vec_id, embedding)
    total, longest = usable.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    result = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def sampled(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        found = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
        return found["vec_id"].to_numpy(), _rows(found["vector"].combine_chunks())

    ids, sample = sampled(usable, SAMPLE)
    lists = fit_centroids(sample, min(MOST_LISTS, -(-total // LIST_SIZE)), float(np.sqrt(longest)))
    tried_ids, tried = sampled(usable.where(is_query), TRIED)
    # So many of a query's k nearest vectors can be expected in the sample.
    lists.try_queries(tried, tried_ids, sample, ids, -(-k * len(ids) // total))
    built = vectors.sparkSession.sparkContext.broadcast(lists)

    @F.arrow_udf("array<int>")
    def lists_of(column: pa.Array) -> pa.Array:
        parts = [built.value.lists_of(_rows(column.slice(i, 2048))) for i in range(0, len(column), 2048)]
        return pa.array([x for part in parts for x in part], pa.list_(pa.int32()))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable.dropDuplicates(["vec_id", "vector"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    stored = cut(distinct.select("vec_id", "vector", F.explode(lists_of("vector")).alias("list")))
    lists.sizes = {r["list"]: r["count"] for r in stored.groupBy("list").count().collect()}
    sized = vectors.sparkSession.sparkContext.broadcast(lists)

    @F.arrow_udf("array<array<int>>")
    def lists_for(column: pa.Array) -> pa.Array:
        enough = 4 * COPIES * (k + 1)
        parts = [sized.value.lists_for(_rows(column.slice(i, 2048)), enough) for i in range(0, len(column), 2048)]
        return pa.array([x for part in parts for x in part], pa.list_(pa.list_(pa.int32())))

    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    queries = cut(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), lists_for("vector").alias("lists")))

    def dealt(rows: DataFrame, own: dict[int, int], other: dict[int, int], mine: str, theirs: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        block = F.pmod(F.xxhash64("query_id" if "query_id" in rows.columns else "vec_id"), _blocks(own, F.col("list"))).cast("int")
        return rows.withColumn(mine, block).withColumn(theirs, F.explode(F.sequence(F.lit(0), _blocks(other, F.col("list")).cast("int") - 1)))

    def best(found: DataFrame) -> DataFrame:
        """The ``k`` best of the rows found for each query, with their ``rank``."""
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        each = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def compared(asked: DataFrame) -> DataFrame:
        """The ``k`` best of each list for each query that reads it, if they reach the query's ``bound``."""
        asking = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
        keys = ["list", "asked_block", "stored_block"]
        left = dealt(asked, asking, lists.sizes, "asked_block", "stored_block").groupBy(*keys)
        right = dealt(stored, lists.sizes, asking, "stored_block", "asked_block").groupBy(*keys)
        return left.cogroup(right).applyInArrow(lambda asked, stored: compare(asked, stored, k), result)

    first = queries.select("query_id", "query", F.lit(float("-inf")).alias("bound"), F.explode(F.col("lists")[0]).alias("list"))
    near = cut(best(compared(first)))
    bounds = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    bounded = queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    others = bounded.select("query_id", "query", "bound", F.explode(F.col("lists")[1]).alias("list"))
    return best(near.drop("rank").unionByName(compared(others))).select("query_id", "rank", "vec_id", "score")
