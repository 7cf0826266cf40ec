from __future__ import annotations

import pytest

from orderwell.llm.passages import DEPTH, remove_repeats
from tests.llm.corpus import SCHEMA, odd_texts, rows, words


def expected(texts: list[str | None]) -> dict:
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        own = words(text)
        for at in range(len(own) - DEPTH + 1):
            first.setdefault(tuple(own[at : at + DEPTH]), i)
    out = {}
    for i, text in enumerate(texts):
        own = words(text)
        gone = {at + k for at in range(len(own) - DEPTH + 1) if first[tuple(own[at : at + DEPTH])] < i for k in range(DEPTH)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_words_left_match_looking_up_every_window(spark, crowd):
    texts = odd_texts()
    found = remove_repeats(spark.createDataFrame(rows(texts), SCHEMA), crowd=crowd).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(texts)
    assert len(found) == len(texts)


def test_repeated_rows_and_missing_ids(spark):
    text = odd_texts()[0]
    given = [(1, text), (1, text), (None, text), (2, text), (2, "short")]
    found = remove_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 60)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).isEmpty()
