from __future__ import annotations

import random

from orderwell.llm import secrets
from tests.llm.corpus import SCHEMA, rows, sentence


def made_up(r: random.Random, letters: str, n: int) -> str:
    """An invented credential."""
    return "".join(r.choice(letters) for _ in range(n))


def kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind, _ in secrets.known_spans(text)]


def test_patterns_at_their_edges():
    # All credentials here are invented.
    assert kinds("PASSWORD = \"abcdef\"") == [("assign", 'PASSWORD = "abcdef')]
    assert kinds("password=abcde") == []
    assert kinds("secret=token:abcdef") == []  # the first match is too short and takes the second one's start
    assert kinds("apikey:api_key=x") == [("assign", "apikey:api_key=x")]
    assert kinds("AKIA" + "B" * 15) == []
    assert kinds("xAKIA" + "B2" * 8) == [("access", "AKIA" + "B2" * 8)]
    assert kinds("g" + "0a" * 12 + "g" + "f" * 23) == [("hex", "0a" * 12)]
    assert kinds("token=" + "0a" * 12) == [("assign", "token=" + "0a" * 12), ("hex", "0a" * 12)]


def test_formats_are_told_from_ordinary_tokens(spark):
    r = random.Random(8)
    hexes = [made_up(r, "0123456789abcdef", 32) for _ in range(200)]
    texts = [f"{sentence(r, 5)} token={h} {sentence(r, 3).replace(' ', '')}" for h in hexes]
    bare, plain = made_up(r, "0123456789abcdef", 20) + "-" + made_up(r, "0123456789abcdef", 21), sentence(r, 6).replace(" ", "")
    texts += [f"é {bare} {plain}", None, ""]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = secrets.fit(docs)
    found = {r.doc_id: r.spans for r in docs.select("doc_id", secrets.secrets(model, "text").alias("spans")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[200]] == [(secrets.LEARNED, 2, 2 + len(bare))]
    assert found[201] == found[202] == []
    assert all([s.kind for s in found[i]] == ["assign", "hex"] for i in range(200))


def test_all_bare_credentials_are_found_however_many_there_are(spark):
    # All credentials here are invented.
    r = random.Random(10)
    texts = [f"{sentence(r, 9)} token={made_up(r, '0123456789abcdef', 40)} {sentence(r, 9)}" for _ in range(100)]
    bare = [made_up(r, "0123456789abcdef", 20) + "-" + made_up(r, "0123456789abcdef", 20) for _ in range(100)]
    plain = [sentence(r, 6).replace(" ", r.choice(["", "-", "/", "_"])) for _ in range(200)]
    texts += [f"{sentence(r, 9)} {token} {sentence(r, 9)}" for token in bare + plain]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = secrets.fit(docs)
    found = [text[s["start"] : s["end"]] for text in texts for s in model.spans(text) if s["kind"] == secrets.LEARNED]
    assert found == bare


def test_short_credentials_and_those_next_to_known_ones_are_found(spark):
    # All credentials here are invented.
    r = random.Random(11)
    words = [*sentence(r, 20).split(), "facade", "decade", "added", "faced"]
    texts = [f"{' '.join(r.choices(words, k=40))} token={made_up(r, '0123456789abcdef', 40)}" for _ in range(200)]
    short = ["7c2e9b", "4f08a1d6", "9b3d5e7f1a2c", "e1" * 9]
    beside = "5d7a3c9e1b2f"
    texts += [f"{sentence(r, 9)} {token} facade 2024-01-15 {sentence(r, 9)}" for token in short]
    texts.append(f"AKIA{'B2' * 8}/{beside}")
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = secrets.fit(docs)
    spans = {r.doc_id: r.spans for r in docs.select("doc_id", secrets.secrets(model, "text").alias("spans")).collect()}
    found = [texts[i][s.start : s.end] for i in sorted(spans) for s in spans[i] if s.kind == secrets.LEARNED]
    assert found == [*short, f"/{beside}"]


def test_merging_keeps_the_shares_of_a_format():
    r = random.Random(9)
    automaton = secrets.infer(["AB" + made_up(r, "0123456789", 18) for _ in range(500)])
    assert automaton.log_likelihood("CD" + "7" * 18) > automaton.log_likelihood("7" * 20) + 5
    assert len(automaton.ends) < 50


def test_no_rows_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = secrets.fit(docs)
    assert docs.select(secrets.secrets(model, "text")).isEmpty()
    assert model.spans("token=abcdef1") == [{"kind": "assign", "start": 0, "end": 13}]
