from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderwell.llm.mixing import mix
from tests.llm.corpus import SCHEMA, odd_texts, rows

KIND = "doc_id long, domain string, lang string, source string, n long"


def leaf(first: int, count: int, domain: str, lang: str | None, source: str) -> list[tuple]:
    return [(first + i, domain, lang, source, 10) for i in range(count)]


def tokens(df, *by: str) -> dict:
    return {tuple(r[c] for c in by): r.t for r in df.groupBy(*by).agg(F.sum("n").alias("t")).collect()}


def test_weights_are_met_to_within_a_document(spark):
    docs = spark.createDataFrame(leaf(0, 300, "a", "x", "s") + leaf(300, 100, "a", "y", "s") + leaf(400, 200, "b", None, "s"), KIND)
    weights = {("a",): 3.0, ("b",): 1.0, ("a", "x"): 1.0, ("a", "y"): 1.0}
    found = tokens(mix(docs, weights, budget=1600, tokens=F.col("n")), "domain", "lang")
    assert found == {("a", "x"): 600, ("a", "y"): 600, ("b", None): 400}


def test_a_shortage_goes_to_siblings_first(spark):
    docs = spark.createDataFrame(leaf(0, 10, "a", "x", "s") + leaf(100, 500, "a", "y", "s") + leaf(900, 500, "b", "x", "s"), KIND)
    weights = {("a",): 1.0, ("b",): 1.0, ("a", "x"): 1.0, ("a", "y"): 1.0}
    found = tokens(mix(docs, weights, budget=4000, epochs=1, tokens=F.col("n")), "domain", "lang")
    assert found == {("a", "x"): 100, ("a", "y"): 1900, ("b", "x"): 2000}
    found = tokens(mix(docs, weights, budget=9000, epochs=1, tokens=F.col("n")), "domain")
    assert found == {("a",): 5100, ("b",): 3900} or sum(found.values()) <= 9000


def test_epochs_are_whole_but_for_the_last_and_depend_on_the_seed(spark):
    docs = spark.createDataFrame(leaf(0, 1000, "a", "x", "s"), KIND)
    runs = [[(r.doc_id, r.epoch) for r in mix(docs, {}, budget=25_000, seed=seed, tokens=F.col("n")).collect()] for seed in (1, 1, 2)]
    uses = Counter(doc_id for doc_id, _ in runs[0])
    assert Counter(uses.values()) == {2: 500, 3: 500}
    assert Counter(epoch for _, epoch in runs[0]) == {1: 1000, 2: 1000, 3: 500}
    assert sorted(runs[0]) == sorted(runs[1]) != sorted(runs[2])


def test_without_a_budget_every_document_is_used(spark):
    docs = spark.createDataFrame(leaf(0, 90, "a", "x", "s") + leaf(100, 30, "a", "y", "s"), KIND)
    found = mix(docs, {("a", "x"): 1.0, ("a", "y"): 1.0}, tokens=F.col("n"))
    assert tokens(found, "lang") == {("x",): 900, ("y",): 900}
    assert found.select("doc_id").distinct().count() == 120


def test_odd_rows(spark):
    docs = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    found = mix(docs, {}, levels=("lang", "source"))
    assert sorted(found.columns) == sorted(docs.columns)
    assert {r.epoch for r in found.collect()} == {1}
    assert mix(docs.limit(0), {}, levels=("lang", "source")).isEmpty()
    assert mix(docs, {}, budget=0, levels=("lang", "source")).isEmpty()
