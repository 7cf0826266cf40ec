from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from orderwell.llm import simhash
from orderwell.llm.components import components
from orderwell.llm.simhash import covering_masks, drop_near_duplicates, near_duplicates, near_links
from tests.llm.corpus import SCHEMA, odd_texts, rows, words


def fingerprint(text: str | None) -> int:
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values: list[int], radius: int) -> dict[int, frozenset[int]]:
    """Each value's group, by comparing all pairs."""
    group = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    return {v: frozenset(g) for v, g in group.items()}


def test_groups_match_comparing_all_pairs(spark):
    given = rows(odd_texts())
    marks = {doc_id: fingerprint(text) for doc_id, text, *_ in given}
    of = groups(sorted(set(marks.values())), 4)
    expected = {i: (m, min(j for j, n in marks.items() if n in of[m])) for i, m in marks.items()}
    found = near_duplicates(spark.createDataFrame(given, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == expected


def test_some_mask_avoids_any_few_positions():
    r = random.Random(1)
    masks = covering_masks(4)
    for _ in range(20_000):
        differing = sum({1 << r.randrange(64) for _ in range(4)})
        assert any(mask & differing == 0 for mask in masks)


def test_crowded_and_sparse_buckets_give_the_same_groups(spark):
    r = random.Random(2)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = {c ^ sum({1 << r.randrange(64) for _ in range(r.randrange(5))}) for c in centres for _ in range(40)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    table = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    expected = {frozenset(signed[v] for v in g) for g in groups(sorted(values), 4).values()}
    for crowd in (2, 1000):
        found = {v: {v} for v in signed.values()}
        for row in components(near_links(table, crowd=crowd)).collect():
            found[row.component].add(row.node)
        assert {frozenset(g) for v, g in found.items() if len(g) > 1} == {g for g in expected if len(g) > 1}


def test_masked_values_are_not_broadcast(spark, monkeypatch):
    """Each fingerprint is listed under 31 masks, which Spark's estimate of a table's size leaves out."""
    monkeypatch.setattr(simhash, "cut", lambda df: df)
    links = near_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    found = components(links.unionByName(spark.createDataFrame([(5, 5), (None, 3), (900, 901)], "a long, b long"))).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 200)} | {(901, 900)}


def test_one_document_of_each_group_stays(spark):
    given = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    groups_ = near_duplicates(given).select("component_id").distinct().count()
    left = drop_near_duplicates(given)
    assert left.columns == given.columns
    assert left.count() == groups_
    assert near_duplicates(given.limit(0)).isEmpty()
