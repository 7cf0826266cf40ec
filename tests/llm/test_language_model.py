from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderwell.llm import language_model
from tests.llm.corpus import SCHEMA, odd_texts, rows, sentence, words


def tokens(text: str | None) -> list[str]:
    return [*words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), ""]


@pytest.mark.parametrize("sent", [0, 5, 40, 200_000])
def test_scores_match_plain_sums_whatever_part_is_sent(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "FREQUENT", sent)
    monkeypatch.setattr(language_model, "HEAD", sent // 2)
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 50)
    docs = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    learned = [tokens(t) for i, t in enumerate(odd_texts()) if i % 4]
    counts = Counter(w for t in learned for w in t)
    pairs = Counter(pair for t in learned for pair in zip(["", *t], t))
    arcs = {pair: (n - language_model.DISCOUNT) / counts[pair[0]] for pair, n in pairs.items()}
    left = Counter({w: 1.0 for w in counts})
    for (first, _), share in arcs.items():
        left[first] -= share
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(found) == len(odd_texts())
    for row in found:
        own = tokens(odd_texts()[row.doc_id])
        root = [(counts[w] + 1) / (total + distinct + 1) for w in own]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(map(math.log10, root)))
        steps = zip(["", *own], own, root)
        assert row.score == pytest.approx(sum(math.log10(arcs.get((a, b), 0) + left.get(a, 1.0) * p) for a, b, p in steps))


def test_arcs_help_unseen_texts_and_every_score_is_finite(spark):
    r = random.Random(1)
    pairs = [" ".join(f"{w} after{w}" for w in sentence(r, 30).split()) for _ in range(60)]
    docs = spark.createDataFrame(rows(pairs), SCHEMA)
    scored = language_model.score_texts(docs, F.col("doc_id") < 50).where("doc_id >= 50").collect()
    assert len(scored) == 10 and all(row.score > row.base_score + 5 for row in scored)
    seen = sorted({w for t in pairs for w in tokens(t)} - {""})
    asked = ["solan", "neverseen", *seen, *(f"solan {w}" for w in seen)]
    both = spark.createDataFrame(rows([*pairs, *asked]), SCHEMA)
    scores = language_model.score_texts(both, F.col("doc_id") < 60).where("doc_id >= 60").collect()
    assert len(scores) == len(asked)
    assert all(math.isfinite(row.score) and row.score < 0 for row in scores)


def test_a_pair_seen_once_is_likelier_than_one_never_seen(spark):
    docs = spark.createDataFrame(rows(["solan mimer", "dutor pavek", "solan mimer", "solan pavek"]), SCHEMA)
    _, _, seen, unseen = sorted(language_model.score_texts(docs, F.col("doc_id") < 2).collect(), key=lambda row: row.doc_id)
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 0.3


def test_no_rows_and_nothing_learned(spark):
    docs = spark.createDataFrame(rows(["a b", None]), SCHEMA)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).isEmpty()
    assert {(r.n_tokens, r.n_known, r.score) for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
