"""Whitening against a plain computation over all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderwell.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def _rows(vectors: list) -> list[tuple]:
    return [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "own") for i, v in enumerate(vectors)]


def _vectors() -> list:
    r = np.random.default_rng(4)
    mixed = r.normal(0, 0.2, (300, 5)) @ r.normal(0, 1, (5, 5)) + 3
    odd = [None, [], [1, None, 1, 1, 1], [math.nan] * 5, [1, 2, 3, 4, math.inf], [1.0] * 3]
    return [*mixed.astype(np.float32).tolist(), *odd, *[mixed[0].astype(np.float32).tolist()] * 200]


def test_components_match_a_plain_computation(spark):
    given = _rows(_vectors())
    found = whiten(spark.createDataFrame(given, SCHEMA)).collect()
    whole = {r[0]: [math.floor(256 * c) for c in r[1]] for r in given if r[1] and len(r[1]) == 5 and all(c is not None and math.isfinite(c) for c in r[1])}
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in sorted(whole) for c in range(1, 5)]
    once = np.array(sorted(set(map(tuple, whole.values()))))
    sums, n = once.sum(0), len(once)
    covariance = np.cov(once.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    signs = {}
    for r in found:
        x = np.array(whole[r.vec_id])
        assert r.n == n
        assert r.deviation == int(((n * x - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        plain = (x - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(plain * r.whitened))
        assert r.whitened == pytest.approx(sign * plain, abs=1e-8)


def test_directions_without_variance_are_left_out(spark):
    line = [[i, 2 * i, 7] for i in range(20)]
    found = whiten(spark.createDataFrame(_rows(line), SCHEMA)).collect()
    assert {(r.component, round(r.explained, 9)) for r in found} == {(1, 1.0)}
    assert whiten(spark.createDataFrame(_rows([[0.5, 0.5]] * 9), SCHEMA)).isEmpty()


def test_large_entries_are_summed_exactly(spark):
    large = [[10.0**9 * i, -i, (i * i) % 7] for i in range(50)]
    found = whiten(spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(large)], "vec_id long, embedding array<double>"))
    assert found.where("component = 1").count() == 50
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-6


def test_no_vectors(spark):
    for rows in ([], _rows([None, []])):
        found = whiten(spark.createDataFrame(rows, SCHEMA))
        assert found.isEmpty()
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
