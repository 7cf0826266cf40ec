from __future__ import annotations

import hashlib

import pytest

from orderwell.llm.exact_dedup import copies_of_texts, drop_copies
from tests.llm.corpus import SCHEMA, odd_texts, rows


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_copies_match_a_plain_grouping(spark, keep, pick):
    given = rows(odd_texts())
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in given:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = copies_of_texts(spark.createDataFrame(given, SCHEMA), keep).collect()
    assert len(found) == len(given)
    assert {tuple(r) for r in found} == expected


def test_one_row_of_each_text_stays_with_its_columns(spark):
    given = [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (3, None), (4, "")]
    left = drop_copies(spark.createDataFrame(given, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert sorted((r.text or "", r.doc_id) for r in left.collect()) == [("", 3), ("a", 7), ("b", None)]


def test_a_text_held_by_a_third_of_all_rows(spark):
    given = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('own ', id)) as text")
    found = copies_of_texts(given).where("group_size > 1")
    assert {(r.keep_id, r.group_size) for r in found.collect()} == {(0, 1000)}


def test_no_rows(spark):
    assert copies_of_texts(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert drop_copies(spark.createDataFrame([], SCHEMA)).isEmpty()
