"""Toxicity and language models: accuracy on held-out texts, exact gradients, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from orderwell.llm import languages, toxicity
from tests.llm.corpus import SCHEMA, odd_texts, rows, sentence


def insulting(r: random.Random, n: int) -> str:
    """A text with made-up insults: one stem with many endings, as inflected words have."""
    words = sentence(r, n).split()
    for _ in range(1 + n // 40):
        words.insert(r.randrange(len(words)), "grobix" + r.choice(["", "en", "ul", "oth", "ita"]))
    return " ".join(words)


def test_toxicity_of_unseen_texts_and_new_forms(spark):
    r = random.Random(5)
    sizes = [r.randrange(8, 300) for _ in range(240)]
    texts = [(insulting if i % 3 == 0 else sentence)(r, n) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    unseen = [sentence(r, 900), f"{sentence(r, 600)} grobixanto {sentence(r, 300)}", "Grobixen!", "", None]
    scores = spark.createDataFrame(rows(unseen), SCHEMA).select("doc_id", toxicity.toxicity(model, "text").alias("s")).collect()
    assert [round(s.s) for s in sorted(scores)] == [0, 1, 1, 0, 0]


def test_a_toxic_passage_scores_alike_wherever_it_begins():
    r = random.Random(9)
    texts = [(insulting if i % 4 == 0 else sentence)(r, r.randrange(30, 200)) for i in range(200)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(200)])
    words, passage = sentence(r, 300).split(), "grobixen " + sentence(r, 30) + " grobixul"
    moved = [" ".join([*words[:at], passage, *words[at:]]) for at in range(100, 124)]
    scores = model.score(pa.array(moved))
    assert scores.min() > 0.9 and np.ptp(scores) < 0.1


def test_nothing_to_learn_scores_zero(spark):
    docs = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    assert {r[0] for r in docs.select(toxicity.toxicity(model, "text")).collect()} == {0.0}


def test_gradients_match_differences():
    r = np.random.default_rng(0)
    h, i = toxicity.HIDDEN, toxicity.INPUTS
    shapes = {"inputs": (2, i, 3 * h), "bias": (2, 3 * h), "recurrent": (2, h, 3 * h), "attention": (2, h), "out": (2, h), "level": (1,)}
    weights = {name: r.normal(0, 0.5, shape) for name, shape in shapes.items()}
    table = np.vstack([r.normal(0, 1, (9, i)), np.zeros((1, i))])
    grid, target = r.integers(0, 9, (5, 7)), np.array([0, 1, 1, 0, 1])

    def loss() -> float:
        chance = toxicity._forward(weights, table, grid)[0]
        return -(target * np.log(chance) + (1 - target) * np.log(1 - chance)).mean()

    gradients = toxicity._gradients(weights, table, grid, target)
    for name, value in weights.items():
        at = tuple(n - 1 for n in value.shape)
        kept, step = value[at], 1e-3
        value[at] = kept + step
        above = loss()
        value[at] = kept - step
        below = loss()
        value[at] = kept
        assert abs((above - below) / 2 / step - gradients[name][at]) < 1e-4


def test_languages_of_unseen_texts(spark):
    endings = {"en": ["ing", "ed", "tion"], "de": ["ung", "keit", "lich"], "fr": ["eux", "aient", "ée"], "es": ["ción", "ados", "ía"], "xx": ["q"]}
    r = random.Random(6)

    def text(lang: str, n: int) -> str:
        return " ".join(r.choice(["st", "ma", "re", "lo"]) + r.choice(endings[lang]) for _ in range(n))

    known = [(i, text(lang, r.randrange(3, 60)), lang) for i, lang in enumerate(list(endings) * 30)]
    model = languages.fit(spark.createDataFrame([*known, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = [(i, text(lang, 12), lang) for i, lang in enumerate(list(endings) * 10)]
    found = spark.createDataFrame(asked, "doc_id long, text string, lang string").select("lang", languages.language(model, "text").alias("f"))
    assert np.mean([r.lang == r.f.lang for r in found.collect()]) > 0.95
    odd = languages.LanguageModel.predict(model, pa.array([None, "", "12 + 7!", "é"])).to_pylist()
    assert [x["lang"] == "und" for x in odd] == [True, True, True, False]
    assert all(0 <= x["score"] <= 1 for x in odd)
    assert languages.train([], []).predict(pa.array(["word"])).to_pylist() == [{"lang": "und", "score": 0.0}]


def test_language_sample_is_bounded_and_counts_repeated_rows_once(spark):
    kept = [(i, f"word {i}", "en") for i in range(3000)] + [(i, f"mot {i}", "fr") for i in range(9)]
    rows_ = [*kept, *[(7, "word 7", "en")] * 1500, (None, "x", "fr"), (5, "", "fr"), (6, None, "fr"), (8, "y", None)]
    docs = spark.createDataFrame(rows_, "doc_id long, text string, lang string")
    found = languages.training_sample(docs, per_language=50).collect()
    assert sorted(r.place for r in found if r.lang == "en") == list(range(1, 51))
    assert len({r.text for r in found if r.lang == "en"}) == 50
    assert {r.text for r in found if r.lang == "fr"} == {"x", *(f"mot {i}" for i in range(9))}
    assert len(found) == 60
