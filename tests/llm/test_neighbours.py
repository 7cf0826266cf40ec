from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderwell.llm import neighbours

KIND = "vec_id long, embedding array<float>, score double"


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    others = [(-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(others)[:k]]


def test_recall_against_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    r = np.random.default_rng(3)
    centres = r.normal(0, 1, (12, 16))
    points = (centres[r.integers(0, 12, 3000)] + r.normal(0, 0.5, (3000, 16))) * r.uniform(0.5, 2, (3000, 1))
    vectors = {i: v.astype(np.float32).astype(np.float64) for i, v in enumerate(points)}
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in vectors.items()], KIND)
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    by_query: dict[int, list] = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append(row)
        assert abs(row.score - float(np.dot(vectors[row.query_id], vectors[row.vec_id]))) < 1e-9
    assert len(by_query) == 150
    hits = sum(len({x.vec_id for x in rows} & set(exact(vectors, q, 10))) for q, rows in by_query.items())
    assert hits >= 0.9 * 1500


def test_recall_with_vectors_of_very_different_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    r = np.random.default_rng(4)
    points = r.normal(0, 1, (6000, 32)) * np.exp(r.normal(0, 1, (6000, 1)))
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(points)], "vec_id long, embedding array<double>, score double")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    scores = points[::20] @ points.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found) == 3000
    assert len({(x.query_id, x.vec_id) for x in found} & true) >= 0.95 * 3000


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 0.0]
    given = [(i, same, 0.0) for i in range(100)] + [(100, [0.5, 0.5], 0.0), (100, [0.5, 0.5], 0.0)]
    given += [(101, None, 0.0), (102, [0.0, 0.0], 0.0), (103, [float("nan"), 1.0], 0.0), (104, [None, 1.0], 0.0), (105, [1.0], 0.0), (None, same, 0.0)]
    found = neighbours.nearest(spark.createDataFrame(given, KIND), F.col("vec_id") % 50 == 0, k=3).collect()
    ranks = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 50, 100)}
    assert ranks == {0: [1, 2, 3], 50: [0, 1, 2], 100: [0, 1, 2]}


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0.0), (1, [2.0, 1.0], 0.0)], KIND)
    assert [tuple(r) for r in neighbours.nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 4.0)]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).isEmpty()
    assert neighbours.nearest(table, F.col("vec_id") == 7).isEmpty()


def test_far_lists_return_only_what_can_be_among_the_nearest(spark, monkeypatch):
    """Vectors without any grouping, so that each query reads most of the lists."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    returned = spark.sparkContext.accumulator(0)
    compare = neighbours.compare

    def counted(*given, **options):
        found = compare(*given, **options)
        returned.add(len(found))
        return found

    monkeypatch.setattr(neighbours, "compare", counted)
    points = np.random.default_rng(6).normal(0, 1, (6000, 24))
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(points)], "vec_id long, embedding array<double>, score double")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    assert len(found) == 3000
    # Ten from every list that is read would be some 1,000 for each of the 300 queries.
    assert returned.value < 300 * 400
