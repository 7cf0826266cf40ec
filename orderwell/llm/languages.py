"""Language of texts by families: first the family, then the language within it.

A text is described by how often each group of three bytes occurs in it. Linear
support vector machines, one for each pair of families, vote for a family; those
for each pair of the family's languages, trained on these alone, then vote
for the language. Languages that are much alike are thus told apart by what differs
between them, not by what sets both apart from all others.

Training is plain numpy on a bounded sample: ``TRAIN_PER_LANGUAGE`` texts of each
language, each at most ``TRAIN_CHARS`` characters long. Scoring is a map over all
rows, whole texts included, without a shuffle. A text that is NULL or has no
letter is ``und`` with score 0, as is every text if nothing could be learned.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.llm.text import slices

TRAIN_PER_LANGUAGE = 400
TRAIN_CHARS = 20_000
BUCKETS = 1 << 13
UNKNOWN = "und"
# Families by ISO 639-1 code; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def profiles(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed three-byte groups, a row of length 1 for each text."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    ends = np.cumsum(pc.binary_length(lowered).to_numpy(zero_copy_only=False))
    octets = np.frombuffer(b"".join(lowered.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8).astype(np.uint32)
    codes = (octets[:-2] | octets[1:-1] << 8 | octets[2:] << 16) * np.uint32(2654435761) >> np.uint32(19)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if end - start > 2:
            out[row] = np.sqrt(np.bincount(codes[start : end - 2], minlength=BUCKETS) / (end - start - 2))
    return out


def _separator(rows: np.ndarray, side: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine; ``side`` is 1 or -1. Both sides count alike."""
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights, mean = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    for step in range(1, steps + 1):
        inside = side * (rows @ weights) < 1
        slope = penalty * weights - (share * side * inside) @ rows
        weights = weights - slope / (penalty * (step + 10))
        mean += (weights - mean) / step if step > steps // 2 else weights - mean
    return mean


@dataclass
class LanguageModel:
    """Separators by pair: of families, and of the languages within each."""

    members: dict[str, list[str]] = field(default_factory=dict)
    separators: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def _vote(self, rows: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name that wins most pairs, then by the wider margins, and its chance against the closest rival."""
        margin = np.full((len(rows), len(names), len(names)), np.inf, np.float32)
        for a, b in combinations(range(len(names)), 2):
            margin[:, a, b] = rows @ self.separators[names[a], names[b]]
            margin[:, b, a] = -margin[:, a, b]
        wins = (margin > 0).sum(2) + np.tanh(np.where(np.isinf(margin), 0, margin).sum(2)) / 2
        best = wins.argmax(1)
        with np.errstate(over="ignore"):
            return best, 1 / (1 + np.exp(-3 * margin[np.arange(len(rows)), best].min(1)))

    def predict(self, texts: pa.Array) -> pa.Array:
        """A struct of ``lang`` and ``score`` for each text."""
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        lettered = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False))
        families = sorted(self.members)
        for part in np.array_split(lettered, 1 + len(lettered) // 512) if families else []:
            rows = profiles(texts.take(pa.array(part)))
            family, sure = self._vote(rows, families)
            for number, name in enumerate(families):
                own = family == number
                if own.any():
                    best, chance = self._vote(rows[own], self.members[name])
                    lang[part[own]] = np.array(self.members[name], object)[best]
                    score[part[own]] = sure[own] * chance
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Fit all separators. Languages are the distinct values of ``langs``."""
    model, lang = LanguageModel(), np.array(langs, object)
    if not len(lang):
        return model
    rows = profiles(pa.array(texts, pa.string()))
    family = np.array([FAMILY_OF.get(code, f"only {code}") for code in langs], object)
    for name in sorted(set(family)):
        model.members[name] = sorted(set(lang[family == name]))
    for groups, names in [(family, sorted(model.members)), *((lang, own) for own in model.members.values())]:
        for a, b in combinations(names, 2):
            both = (groups == a) | (groups == b)
            model.separators[a, b] = _separator(rows[both], np.where(groups[both] == a, 1, -1).astype(np.float32))
    return model


def training_sample(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> DataFrame:
    """``lang`` and ``text`` of up to ``per_language`` rows of each language: those with the lowest hashes.

    Rows are first counted by the length of their hash in bits. Each bit less
    halves them, so the lengths that are needed hold only a few times
    ``per_language`` rows, and only these are put in order. Rows that repeat
    both ``doc_id`` and text count once.
    """
    known = docs.select("text", "lang", F.xxhash64("doc_id", "text").alias("hash"))
    known = known.where("lang is not null").where(F.length("text").between(1, TRAIN_CHARS))
    known = known.withColumn("bits", F.length(F.bin("hash")))
    counts = known.groupBy("lang", "bits").agg(F.approx_count_distinct("hash").alias("n"))
    shorter = Window.partitionBy("lang").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)
    # Counts are estimates, so a fifth more is taken than they ask for.
    needed = counts.withColumn("before", F.coalesce(F.sum("n").over(shorter), F.lit(0))).where(F.col("before") < 1.2 * per_language)
    # One row for each language, of each of which the driver gets whole texts anyway.
    longest = needed.groupBy("lang").agg(F.max("bits").alias("longest"))
    low = known.join(F.broadcast(longest), "lang").where("bits <= longest")
    low = low.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    ranked = Window.partitionBy("lang").orderBy("bits", "hash")
    places = low.withColumn("bits", F.length(F.bin("hash"))).withColumn("place", F.row_number().over(ranked))
    return places.where(F.col("place") <= per_language).select("lang", "place", "text")


def fit(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of the rows that have a ``lang``."""
    rows = sorted(training_sample(docs, per_language).collect(), key=lambda r: (r.lang, r.place))
    return train([r.text for r in rows], [r.lang for r in rows])


def language(model: LanguageModel, text: Column | str) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text; the model, whose size is fixed, is broadcast."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [sent.value.predict(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else LanguageModel().predict(texts)

    return predicted(text)
