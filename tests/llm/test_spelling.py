"""Spelling variants against a comparison of every two words. All words are made up for the tests."""

from __future__ import annotations

import random
from itertools import count

import pytest

from orderwell.llm import spelling
from orderwell.llm.spelling import group_variants, runs_of_letters, trie_paths, vocabulary


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, n, form[word], root, len(near[word]), counts.get(form[word])))
    return rows


def _some_words() -> dict[str, int]:
    """Words of few letters, so that many are near each other, have letters in a row and tie."""
    r = random.Random(5)
    words = {"".join(r.choice("aabé") for _ in range(r.randint(5, 8))) for _ in range(300)}
    chain = {"x" * 7 + "y" * i: 5**i for i in range(1, 9)}
    return {w: r.choice((5, 5, 30, 200)) for w in words} | chain | {"z" * 3000: 9, "z" * 2999: 50, "alone" * 2: 7}


@pytest.mark.parametrize("part_words", [100_000, 40])
def test_neighbours_and_roots_match_a_comparison_of_all_words(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    counts = _some_words()
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "n", "form", "root", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts)
    assert set(rows) == _expected(counts)


def test_parts_of_a_trie_number_shared_nodes_alike():
    words = sorted(_some_words())
    whole = list(trie_paths(words, count(1)))
    cuts = [words[60], words[61], words[150]]
    known = dict(zip(cuts, trie_paths(cuts, count(1))))
    parts, first = [], 1 << 40
    for low, high in zip(["", *cuts], [*cuts, ""]):
        inside = [w for w in words if w >= low and (w < high or not high)]
        parts += trie_paths(inside, count(first), (low, known.get(low, [0])), (high, known.get(high, [0])))
        first += 1 << 40
    renamed = {}
    for one, other in zip(whole, parts, strict=True):
        assert len(one) == len(other)
        for a, b in zip(one, other):
            assert renamed.setdefault(a, b) == b
    assert len(set(renamed.values())) == len(renamed)


def test_runs_of_letters_and_their_counts(spark):
    texts = [(1, "Zebras, zebras ZEBRAS3zebras\nÉcole école", 0), (1, None, 0), (2, "", 0), (None, "zebras _ 42", 0)]
    words = runs_of_letters(spark.createDataFrame(texts, "doc_id long, text string, word int"))
    assert sorted((r.doc_id, r.word) for r in words.where("doc_id = 1").collect()) == [(1, w) for w in sorted(["zebras"] * 4 + ["École", "école"])]
    assert [tuple(r) for r in vocabulary(words).collect()] == [("zebras", 5)]


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).isEmpty()
