"""Small corpora built for the tests. All texts, credentials among them, are made up."""

from __future__ import annotations

import random
import re

WORDS = [f"{a}{b}" for a in ("ba", "co", "du", "fi", "lo", "mi", "nu", "pa", "ri", "so") for b in ("lan", "mer", "nis", "tor", "vek", "zul")]
SCHEMA = "doc_id long, text string, lang string, source string, score double, kept boolean, epoch int"


def sentence(random_: random.Random, n: int) -> str:
    return " ".join(random_.choice(WORDS) for _ in range(n))


def rows(texts: list[str | None]) -> list[tuple]:
    """Rows of ``SCHEMA``, whose last columns clash with names that operators use."""
    return [(i, text, "en" if i % 2 else None, f"s{i % 3}", 0.5, True, 9) for i, text in enumerate(texts)]


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, NULL, empty, blank and very long texts."""
    r = random.Random(3)
    base, shared = sentence(r, 60), sentence(r, 30)
    near = [" ".join([*base.split()[:i], "changed", *base.split()[i + 1 :]]) for i in (0, 30, 59)]
    mixed = [f"{sentence(r, 20)} {shared} {sentence(r, 5)}" for _ in range(6)]
    return [base, None, base, "", *near, " \t\n", *mixed, base.upper(), sentence(r, 12), sentence(r, 13), "one", "one two", "x" * 50_000, sentence(r, 20_000), "é ß\x1cü \x0b z", base]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
